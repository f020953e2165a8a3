"""Unit tests for the streaming folder source: partition planning and reads as files are added and removed."""

import pytest

from wattledger.sources.folders import Folder
from wattledger.streaming import arrivals
from wattledger.streaming.arrivals import FolderReader


@pytest.fixture
def inbox(tmp_path) -> Folder:
    return Folder(f"file:{tmp_path}")


@pytest.fixture
def poll(inbox):
    """Provide a function that runs one micro-batch manually and returns the paths read by each task."""
    reader = FolderReader(inbox, tasks=4)
    offsets = [reader.initialOffset()]

    def run_micro_batch() -> list[list[str]]:
        offsets.append(reader.latestOffset())
        batches_by_task = map(reader.read, reader.partitions(*offsets[-2:]))
        return [
            [path for batch in batches for path in batch["path"].to_pylist()]
            for batches in batches_by_task
        ]

    return run_micro_batch


def test_flat_folder_is_split_across_tasks_and_new_file_relists_only_its_bucket(
    inbox, poll
):
    paths = sorted([".c.xlsx", "_nord/a/b/_d", *(f"{n}.xlsx" for n in range(600))])
    for path in [*paths, "_checkpoint/0", f"_staging-{'0' * 32}/.1.partial"]:
        inbox.write(path, b"")
    paths_by_task = poll()
    assert (
        sorted(sum(paths_by_task, [])) == paths
        and len(paths_by_task) == 4
        and max(map(len, paths_by_task)) < 200
    )
    assert poll() == []

    inbox.write("_nord/a/e", b"")
    (listed_paths,) = poll()
    assert "_nord/a/e" in listed_paths and len(listed_paths) < 15


def test_detects_file_added_as_another_is_removed(inbox, poll):
    inbox.write("nord/a.xlsx", b"")
    poll()
    inbox.move("nord/a.xlsx", "nord/b.xlsx")
    assert poll() == [["nord/b.xlsx"]]


def test_overwritten_file_is_listed_again(inbox, poll):
    inbox.write("a.xlsx", b"")
    poll()
    inbox.write("a.xlsx", b"corrected")
    assert [poll(), poll()] == [[["a.xlsx"]], []]


def test_follows_symlinks_unless_cyclic(tmp_path):
    inbox = Folder(f"file:{tmp_path}/in")
    for path in ("in/a/1", "in/b/2", "elsewhere/3"):
        Folder(f"file:{tmp_path}").write(path, b"")
    for link, target in {
        "a/b": "../b",
        "b/a": "../a",
        "c": "../elsewhere",
        "up": "..",
        "self": "self",
    }.items():
        (tmp_path / "in" / link).symlink_to(target)
    files = sorted(
        entry["path"]
        for entry in inbox.entries(recursive=True)
        if entry["size"] is not None
    )
    assert files == [
        "a/1",
        "a/b/2",
        "a/b/a",
        "b/2",
        "b/a/1",
        "b/a/b",
        "c/3",
        "self",
        "up",
    ]


def test_no_files_are_missed_when_folder_exceeds_poll_limit(inbox, poll, monkeypatch):
    monkeypatch.setattr(arrivals, "MAX_POLLED_FILES", 3)
    for file_no in range(30):
        inbox.write(str(file_no), b"")
        assert str(file_no) in sum(poll(), [])
