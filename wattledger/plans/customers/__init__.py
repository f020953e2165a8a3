"""Customer entity resolution and segmentation."""
