"""Archives and pages here are made up for the tests."""

import gzip
import os

from pyspark.sql import functions as F

from clipstat.llm.hot_keys import join_lookup
from clipstat.llm.web_archives import payload_digest, read_arc, read_warc, write_warc

HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n"
V1 = b"1 0 Example\nURL IP-address Archive-date Content-type Archive-length\n"
V2 = b"2 0 Example\nURL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length\n"


def archive(folder, name, version, records, cut=0, members=False):
    """A compressed archive of (url, date, content); without its last ``cut`` bytes."""
    about, middle = (V1, b"") if version == 1 else (V2, b"200 - - 0 x.arc ")
    parts = [b"filedesc://x.arc 0.0.0.0 20010203040506 text/plain %s%d\n%s\n" % (middle, len(about), about)]
    parts += [b"%s 192.0.2.7 %s text/html %s%d\n%s\n" % (url, date, middle, len(c), c) for url, date, c in records]
    os.makedirs(folder, exist_ok=True)
    data = b"".join(parts)
    with open(f"{folder}/{name}.arc.gz", "wb") as f:
        f.write(b"".join(map(gzip.compress, parts)) if members else gzip.compress(data[:len(data) - cut]))


def by_url(df):
    return {r["url"]: r for r in df.collect()}


def test_reads_both_versions(spark, scratch):
    fake = HEAD + b"line\n\nhttp://fake/ 192.0.2.1 20200101000000 text/html 4\nabcd\r\n\r\nWARC/1.1\r\n\r\n"
    first = [(b"http://a/1", b"20010203040506", HEAD + b"one"), (b"http://a/ with blank", b"20010203040506", fake),
             (b"http://a/empty", b"200102030405", HEAD), (b"http://a/none", b"20010203040506", b""),
             (b"dns:a", b"20010203040506", b"a 192.0.2.7\n"), (b"http://a/unix", b"1999", b"HTTP/1.0 200 OK\nA: b\n\nbody\n\n")]
    archive(scratch, "one", 1, first)
    archive(scratch, "two", 2, [(u.replace(b"/a", b"/b").replace(b":a", b":b"), d, c) for u, d, c in first], members=True)
    archive(scratch, "three", 2, [])
    found = by_url(read_arc(spark, scratch))
    assert len(found) == 12 and len({r["record_id"] for r in found.values()}) == 12
    for site in "ab":
        page = lambda name: found[f"http://{site}/{name}"]
        assert (bytes(page("1")["head"]), bytes(page("1")["payload"])) == (HEAD, b"one")
        assert bytes(page(" with blank")["payload"]) == fake[len(HEAD):]
        assert (page("empty")["payload_bytes"], page("none")["payload_bytes"]) == (0, 0)
        assert (page("none")["type"], found[f"dns:{site}"]["type"], page("1")["type"]) == ("resource", "resource", "response")
        assert bytes(page("unix")["payload"]) == b"body\n\n"
        assert (page("1")["date"], page("empty")["date"], page("unix")["date"]) == (
            "2001-02-03T04:05:06Z", "2001-02-03T04:05:00Z", "1999-01-01T00:00:00Z")
    assert not any(r["truncated"] for r in found.values())


def test_wrong_lengths_and_cut_archives(spark, scratch):
    archive(scratch, "cut", 1, [(b"http://a/1", b"2001", HEAD + b"whole"), (b"http://a/2", b"2001", HEAD + b"cut here")], cut=5)
    with open(f"{scratch}/plain.arc.gz", "wb") as f:  # the first length is too small, so junk follows the record
        f.write(gzip.compress(b"http://b/1 192.0.2.7 2001 text/html 2\nabcdef\njunk\nhttp://b/2 192.0.2.7 2001 text/html 3\nxyz"))
    found = by_url(read_arc(spark, scratch))
    assert {u: (bytes(r["payload"]), r["truncated"]) for u, r in found.items()} == {
        "http://a/1": (b"whole", False), "http://a/2": (b"cut ", True), "http://b/1": (b"ab", False), "http://b/2": (b"xyz", False)}


def test_round_trip_with_revisits(spark, scratch, work):
    pages = [b"", b"", b"same" * 9, b"same" * 9, b"same" * 9, b"other\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n", b"\xff\xfe raw \x00"]
    archive(f"{scratch}/arc", "a", 1, [(b"http://a/%d" % i, b"20010203040506", HEAD + p) for i, p in enumerate(pages)])
    records = read_arc(spark, f"{scratch}/arc")
    write_warc(records, f"{scratch}/warc", work, latest=F.col("url"), least_bytes=1)
    before, after = by_url(records), by_url(read_warc(spark, f"{scratch}/warc"))
    assert len(after) == len(pages)
    for i, page in enumerate(pages):
        r = after[f"http://a/{i}"]
        again = i in (2, 3)
        assert r["record_id"] == before[f"http://a/{i}"]["record_id"]
        assert (r["type"], r["payload_bytes"], r["payload_digest"]) == ("revisit" if again else "response", len(page), payload_digest(page))
        assert r["refers_to"] == (after["http://a/4"]["record_id"] if again else None)
        assert again or bytes(r["payload"]) == page
        assert bytes(r["head"]) == HEAD and r["date"] == "2001-02-03T04:05:06Z"


def test_no_records(spark, scratch, work):
    archive(f"{scratch}/arc", "a", 1, [])
    write_warc(read_arc(spark, f"{scratch}/arc"), f"{scratch}/warc", work, latest=F.col("url"))
    assert read_warc(spark, f"{scratch}/warc").collect() == []


def test_hot_keys_join_as_others(spark):
    rows = spark.range(5_000).select("id", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("key"))
    lookup = rows.groupBy("key").agg(F.count("*").alias("n"), F.max("id").alias("last")).where("key % 2 = 0")
    got = join_lookup(rows, lookup, "key", "n")
    assert sorted(map(tuple, got.select("id", "last").collect())) == sorted(
        map(tuple, rows.join(lookup, "key").select("id", "last").collect()))
