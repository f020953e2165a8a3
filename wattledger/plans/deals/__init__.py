"""Deal history across exports and meter history across deals."""
