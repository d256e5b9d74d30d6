"""Tests for appending deliveries to stored tables, including reruns and interruptions."""

import pytest

from starmill.jobs import append
from starmill.jobs.append import append_delivery
from starmill.sources.tables import read_table
from starmill.storage.published import PublishedTable
from tests.support import collect_multiset, rows


@pytest.fixture
def deliver(spark, tmp_path):
    def append_files(name: str, title: str, **files: str) -> None:
        (tmp_path / name).mkdir(exist_ok=True)
        for file_name, content in files.items():
            (tmp_path / name / file_name).write_text(content)
        (tmp_path / f"{name}.csv").write_text(f"7,1999,{title}\n")
        append_delivery(
            spark, f"{tmp_path}/{name}", f"{tmp_path}/{name}.csv", f"{tmp_path}/out"
        )

    return append_files


def test_append_delivery_is_idempotent(spark, deliver, tmp_path):
    for _ in range(2):
        deliver(
            "first",
            "Old",
            a="7:\n",
            b="7:\n1,4,2004-02-29\n1,4,2004-02-29\n2,9,2004-02-29\n",
        )
        deliver("second", "New", a="7:\n3,5,2005-01-01\n", c="7:\n4,1,2005-01-01\n")
    ratings = read_table(spark, f"{tmp_path}/out", "ratings")
    assert collect_multiset(ratings.select("customer_id", "shard")) == {
        (1, 2): 2,
        (3, 1): 1,
        (4, 3): 1,
    }
    assert rows(read_table(spark, f"{tmp_path}/out", "movies")) == [(7, 1999, "Old")]
    quarantine = PublishedTable(spark, f"{tmp_path}/out/quarantine").read()
    assert rows(quarantine) == [("b", "2,9,2004-02-29", "rating_out_of_range")]


def test_retry_after_partial_append_does_not_lose_or_duplicate_rows(
    spark, deliver, tmp_path, monkeypatch
):
    append_once = append._append_once
    content = "7:\n1,4,2004-02-29\nno rating\n"

    def append_then_fail(*args):
        append_once(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(append, "_append_once", append_then_fail)
        deliver("first", "Old", a=content)
    deliver("first", "Old", a=content)
    assert read_table(spark, f"{tmp_path}/out", "ratings").count() == 1
    assert PublishedTable(spark, f"{tmp_path}/out/quarantine").read().count() == 1
