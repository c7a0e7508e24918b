"""Tests for shared storage, caching and size limits."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from fairsketch.plans import storage
from fairsketch.plans.frames import collect_bounded
from fairsketch.plans.joins import MAX_BROADCAST_VALUES, broadcast_if_small
from fairsketch.plans.journal import Journal
from fairsketch.plans.reuse import cached
from fairsketch.plans.settings import default_settings
from tests.builders import get_query_plan


def test_work_dirs_are_created_under_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    persistent_dir = Path(storage.new_folder(spark, "kept"))
    with storage.scratch_folder(spark, "scratch") as scratch_dir:
        assert Path(scratch_dir).parent == persistent_dir.parent == checkpoint_dir
    assert persistent_dir.is_dir() and not Path(scratch_dir).exists()


def test_cluster_session_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_local_session_falls_back_to_temp_dir():
    dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: dirs[-1],
        setCheckpointDir=dirs.append,
    )
    session = SimpleNamespace(conf={}, sparkContext=context)
    assert storage.shared_folder(session) == storage.shared_folder(session) == dirs[1]
    assert Path(dirs[1]).is_dir()


def test_atomic_write_does_not_overwrite_existing_file(spark, tmp_path):
    path = str(tmp_path / "note.json")
    storage.write_text_atomically(spark, path, "first")
    with pytest.raises(FileExistsError):
        storage.write_text_atomically(spark, path, "second")
    assert storage.read_text(spark, path) == "first"


def test_reopened_journal_resumes_from_last_entry(spark, tmp_path):
    for length in range(10):
        journal = Journal(spark, str(tmp_path), {})
        assert (len(journal), journal.last().get("next", 0)) == (length, length)
        journal.append({"next": length + 1})


def test_nested_cache_is_unpersisted_only_by_outermost_context(spark):
    df = spark.range(17)
    with cached(df):
        with cached(df):
            assert df.storageLevel.useMemory
        assert df.storageLevel.useMemory
    assert not df.storageLevel.useMemory


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="at most 3 rows"):
        collect_bounded(spark.range(4), 3, "rows")


def test_broadcast_hint_is_applied_only_within_size_limit(spark):
    for bound, is_hinted in (
        (MAX_BROADCAST_VALUES, True),
        (MAX_BROADCAST_VALUES + 1, False),
    ):
        plan = get_query_plan(broadcast_if_small(spark.range(3), bound), "extended")
        assert ("strategy=broadcast" in plan) == is_hinted


def test_default_setting_stays_set_until_last_context_exits(spark):
    first, second = (
        default_settings(spark, {"made.up.setting": "on"}) for _ in range(2)
    )
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get("made.up.setting") == "on"
    assert spark.conf.get("made.up.setting", None) is None
