"""Loading and following folders of real log files: text, gzip and tab-separated."""

from __future__ import annotations

import gzip
import os
import uuid

import pytest
from pyspark.sql import functions as F

from accesslens.operators import rankings
from accesslens.plans.store import LogStore
from accesslens.streaming import live
from sample_logs import SITE_FILES_SCHEMA, clf

HEADER = "host\tlogname\ttime\tmethod\turl\tresponse\tbytes\treferer\tuseragent"


@pytest.fixture
def upload(scratch):
    """An empty folder for made-up uploads, and a function that puts a file into it."""
    root = f"{scratch}/uploads-{uuid.uuid4().hex[:8]}"
    for form in ("text", "tsv"):
        os.makedirs(f"{root}/{form}/new files")

    def put(form: str, name: str, *lines: str) -> str:
        path, data = f"{root}/{form}/new files/{name}", "".join(f"{line}\n" for line in lines).encode()
        with open(path, "wb") as f:
            f.write(gzip.compress(data) if name.endswith(".gz") else data)
        return f"file:{path}"

    return root, put


def registered(spark, *files: tuple[str, str]):
    return spark.createDataFrame([(k, "a@example.org", site, f, None, None) for k, (site, f) in enumerate(files)], SITE_FILES_SCHEMA)


def folders(root):
    return {"text": f"{root}/text", "tsv": f"{root}/tsv"}


def seen(store):
    rows = store.requests().select("site", "source_file", "format", "line_no", "path", "status").collect()
    return sorted((r["site"], r["source_file"].rsplit("/", 1)[1], *r[2:]) for r in rows)


def three_files(spark, put):
    plain = put("text", "a [1].log", clf("h1", 3, "/x.html", 200, 1), "", "junk\r", clf("h2", 3, "/y", 404, "-"))
    packed = put("text", "b.log.gz", "junk", clf("h1", 4, "/x.html", 200, 1))
    tabs = put("tsv", "c.tsv", HEADER, 'h3\t-\t1741000000\tGET\t/"q",z\t200\t5\t\t', "h1\t-\tbad\tGET\t/x.html\t500\t7")
    put("text", "unknown.log", clf("h9", 4, "/never", 200, 1))
    site_files = registered(spark, ("shop", plain), ("shop", packed), ("007", packed), ("shop", tabs), ("shop", tabs))
    wanted = [
        ("007", "b.log.gz", "text", 1, None, None), ("007", "b.log.gz", "text", 2, "/x.html", 200),
        ("shop", "a [1].log", "text", 1, "/x.html", 200), ("shop", "a [1].log", "text", 2, None, None),
        ("shop", "a [1].log", "text", 3, None, None), ("shop", "a [1].log", "text", 4, "/y", 404),
        ("shop", "b.log.gz", "text", 1, None, None), ("shop", "b.log.gz", "text", 2, "/x.html", 200),
        ("shop", "c.tsv", "tsv", 2, '/"q",z', 200), ("shop", "c.tsv", "tsv", 3, "/x.html", 500),
    ]
    return site_files, wanted


def test_files_of_all_kinds_load_once(spark, scratch, upload):
    root, put = upload
    site_files, wanted = three_files(spark, put)
    store = LogStore(spark, f"{scratch}/store-{uuid.uuid4().hex[:8]}")
    unknown = [r["source_file"].rsplit("/", 1)[1] for r in store.load_log_files(folders(root), site_files).collect()]
    assert unknown == ["unknown.log"]
    assert seen(store) == wanted
    store.load_log_files(folders(root), site_files)
    assert seen(store) == wanted


@pytest.mark.parametrize("table", ["requests", "loaded_files", "ranking_counts", "replaced_files", "finished_loads"])
def test_a_load_broken_off_before_any_write_leaves_no_trace(spark, scratch, upload, monkeypatch, table):
    root, put = upload
    site_files, wanted = three_files(spark, put)
    store = LogStore(spark, f"{scratch}/store-{uuid.uuid4().hex[:8]}")
    write = LogStore._append

    def break_off(self, rows, name, *partitions):
        if name == table:
            raise OSError("made-up failure")
        write(self, rows, name, *partitions)

    monkeypatch.setattr(LogStore, "_append", break_off)
    with pytest.raises(OSError, match="made-up"):
        store.load_log_files(folders(root), site_files, replace_changed=True)
    assert seen(store) == [] and store.loaded_files().count() == 0 and store.ranking_counts().count() == 0
    monkeypatch.undo()
    store.load_log_files(folders(root), site_files)
    assert seen(store) == wanted


def test_an_upload_under_an_old_name_replaces_its_rows(spark, scratch, upload):
    root, put = upload
    one = put("text", "one.log", clf("h1", 3, "/old", 200, 1))
    two = put("text", "two.log", clf("h1", 3, "/stays", 200, 1))
    site_files = registered(spark, ("shop", one), ("shop", two))
    store = LogStore(spark, f"{scratch}/store-{uuid.uuid4().hex[:8]}")
    store.load_log_files(folders(root), site_files)
    before = {r["source_file"]: r["load_id"] for r in store.loaded_files().collect()}
    put("text", "one.log", clf("h1", 3, "/new", 200, 1), clf("h1", 3, "/new", 200, 1))
    store.load_log_files(folders(root), site_files)
    assert [r[4] for r in seen(store)] == ["/old", "/stays"]  # only replaced when asked to
    store.load_log_files(folders(root), site_files, replace_changed=True)
    assert [r[4] for r in seen(store)] == ["/new", "/new", "/stays"]
    after = {r["source_file"]: r["load_id"] for r in store.loaded_files().collect()}
    assert after[two] == before[two] and after[one] != before[one]
    counts = {r["name"]: r["value"] for r in store.ranking_counts().where("section = 'top_files'").collect()}
    assert counts == {"/new": 2, "/stays": 1}


@pytest.mark.parametrize("stop_at", ["finished_loads", "rankings"])
def test_following_a_folder_survives_a_stop_during_an_update(spark, scratch, upload, monkeypatch, stop_at):
    root, put = upload
    tag = uuid.uuid4().hex[:8]
    store = LogStore(spark, f"{scratch}/store-{tag}")
    names = [("shop", f"file:{root}/text/new files/{n}.log") for n in "abc"] + [("shop", f"file:{root}/tsv/new files/d.tsv")]
    site_files = registered(spark, *names)

    def follow():
        live.run_until_caught_up(live.follow_log_folder(store, folders(root), site_files, f"{scratch}/ranks-{tag}", f"{scratch}/ckpt-{tag}", files_per_trigger=1))

    put("text", "a.log", clf("h1", 3, "/x.html", 200, 1), clf("h1", 3, "/y", 200, 1))
    follow()
    put("text", "b.log", clf("h2", 3, "/y", 200, 1))
    put("tsv", "d.tsv", HEADER, "h2\t-\t1741000000\tGET\t/y\t200\t5\t\t")

    def fail(*_):
        raise OSError("made-up stop")

    with monkeypatch.context() as patch:
        patch.setattr(LogStore, "_finish", fail) if stop_at == "finished_loads" else patch.setattr(live, "_newest_version", fail)
        with pytest.raises(Exception, match="made-up stop"):
            follow()
    follow()
    put("text", "c.log", clf("h1", 3, "/x.html", 200, 1))
    put("text", "unknown.log", clf("h9", 3, "/never", 200, 1))
    follow()
    got = sorted(tuple(r) for r in live.read_live_table(spark, f"{scratch}/ranks-{tag}").select("section", "rank", "name", "value").collect())
    assert got == [("top_10_pages", 1, "/x.html", 2), ("top_files", 1, "/y", 3), ("top_files", 2, "/x.html", 2), ("top_ip", 1, "h1", 3), ("top_ip", 2, "h2", 2)]
    assert store.requests().where(F.col("path").isNotNull()).count() == 5
    assert got == sorted(tuple(r)[2:] for r in rankings.site_rankings(store.requests()).collect())
