"""The streaming extraction follows late fetches: a late failure removes records, a later
success brings them back; after every batch it equals the batch extraction so far."""

from __future__ import annotations

import glob
import os

from quire.operators import pages as ops
from quire.schemas import CATALOG_PAGES
from quire.streaming import extract_stream

from pagemaker import card, detail, listing, row

H = "http://late.example/catalogue/"


def _batch_records(spark, rows):
    pages = spark.createDataFrame(rows, CATALOG_PAGES)
    return sorted(tuple(r) for r in ops.records(ops.counting_pages(pages)).collect())


def test_late_fetches_replace_earlier_ones(spark, scratch):
    waves = [
        [row(1, H + "page-1.html", listing([card("a_1", "Alpha"), card("b_2", "Beta"),
                                            card("c_3", "Gamma", with_img=False)],
                                           next_link=False)),
         row(1, H + "a_1/index.html", detail()),
         row(1, H + "b_2/index.html", detail(attrs=[("UPC", "b")]))],
        # A later fetch of b_2 fails: its record goes.
        [row(1, H + "b_2/index.html", "err", status=503, minutes=30)],
        # An even later fetch succeeds again, and a retry of page 1 arrives out of order
        # with an older time, which must not win.
        [row(1, H + "b_2/index.html", detail(attrs=[("UPC", "b2")]), minutes=60),
         row(1, H + "page-1.html", listing([]), minutes=-10)],
    ]
    source = os.path.join(scratch, "in")
    root = os.path.join(scratch, "out")
    ckpt = os.path.join(scratch, "ckpt")
    seen = []
    for i, wave in enumerate(waves):
        spark.createDataFrame(wave, CATALOG_PAGES).coalesce(1).write.parquet(
            os.path.join(source, f"wave-{i}"))
        query = extract_stream.start(spark, os.path.join(source, "*"), root, ckpt)
        query.awaitTermination()
        seen += wave
        got = sorted(tuple(r) for r in extract_stream.current_records(spark, root).collect())
        assert got == _batch_records(spark, seen), f"after wave {i}"
    final = {r.card_pos: r.upc for r in extract_stream.current_records(spark, root).collect()}
    assert final == {1: "u1", 2: "b2"}
    rejects = extract_stream.current_rejects(spark, root).collect()
    assert [(r.kind, r.card_pos) for r in rejects] == [("card", 3)]
    assert "image" in rejects[0].reason and rejects[0].html


def test_hosts_of_a_crawl_keep_their_cards(spark, scratch):
    """Two hosts of one crawl both have a page 1 with a card in first place."""
    rows = []
    for host in ("one", "two"):
        site = f"http://{host}.example/catalogue/"
        rows += [row(1, site + "page-1.html", listing([card("a_1", "Alpha"), card("b_2", "Beta")],
                                                      next_link=False)),
                 row(1, site + "a_1/index.html", detail(attrs=[("UPC", host)])),
                 row(1, site + "b_2/index.html", detail())]
    source, root = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    spark.createDataFrame(rows, CATALOG_PAGES).write.parquet(source)
    extract_stream.start(spark, source, root, os.path.join(scratch, "ckpt"),
                         files_per_batch=100).awaitTermination()
    got = sorted(tuple(r) for r in extract_stream.current_records(spark, root).collect())
    assert len(got) == 4 and got == _batch_records(spark, rows)


def test_stream_carries_on_from_compacted_tables(spark, scratch):
    first = [row(1, H + "page-1.html", listing([card("a_1", "Alpha"), card("b_2", "Beta")], next_link=False)),
             row(1, H + "a_1/index.html", detail()), row(2, H + "page-1.html", listing([card("a_1", "Other")]))]
    waves = [first, [row(2, H + "a_1/index.html", detail())], [row(1, H + "b_2/index.html", detail())]]
    source, roots = os.path.join(scratch, "in"), [os.path.join(scratch, x) for x in ("one", "one", "two")]
    for i, (wave, root) in enumerate(zip(waves, roots)):
        if i == 2:
            extract_stream.compact(spark, roots[0], root)
            versions = spark.read.parquet(os.path.join(root, extract_stream.READINGS)).select("crawl_id", "version")
            assert sorted(map(tuple, versions.distinct().collect())) == [(1, 0), (2, 1)]
        spark.createDataFrame(wave, CATALOG_PAGES).coalesce(1).write.parquet(os.path.join(source, f"wave-{i}"))
        extract_stream.start(spark, os.path.join(source, "*"), root, os.path.join(scratch, "ckpt")).awaitTermination()
    got = sorted(tuple(r) for r in extract_stream.current_records(spark, roots[2]).collect())
    assert len(got) == 3 and got == _batch_records(spark, sum(waves, []))


def test_a_batch_writes_few_files_per_crawl(spark, scratch):
    rows = [row(crawl, f"http://shop.example/catalogue/b_{i}/index.html", detail())
            for crawl in range(5) for i in range(40)]
    extract_stream.apply_batch(scratch, spark.createDataFrame(rows, CATALOG_PAGES).repartition(4), 0)
    files = glob.glob(os.path.join(scratch, extract_stream.READINGS, "crawl_id=*", "version=0", "*.parquet"))
    assert len(files) == 5
    assert spark.read.parquet(os.path.join(scratch, extract_stream.READINGS)).count() == 200
