"""Scans meet the fetches of their page however the two streams are cut."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from safra.streaming import scan_pages

START = datetime(2024, 3, 9, 22)


def stream(spark, folder, schema):
    return spark.readStream.schema(schema).option("recursiveFileLookup", "true").option("maxFilesPerTrigger", 1).parquet(folder)


@pytest.mark.parametrize("ahead", [[(2, 1), (3, 4)], [(1, 4), (4, 1)]])  # files of scans and of pages in each run
def test_matches_equal_all_pairs(spark, folder, ahead):
    # Made up: a fetch or scan every five hours, some exactly a day apart.
    scans = [(i, f"/{i % 4}", START + timedelta(hours=5 * i)) for i in range(60)]
    pages = [(i, f"/{i % 3}", START + timedelta(hours=5 * i - 1 + i % 3, microseconds=i % 2)) for i in range(60) if i % 7]
    want = defaultdict(set)
    for s, url, at in scans:
        want[s] = {p for p, page, time in pages if page == url and abs(time - at) <= timedelta(hours=24)} or {None}
    places = [0, 0]
    for run in ahead:
        for k, (rows, schema) in enumerate([(scans, scan_pages.SCANS), (pages, scan_pages.PAGES)]):
            size = -(-len(rows) // 5)
            for _ in range(run[k]):
                part = rows[places[k] * size:(places[k] + 1) * size]
                spark.createDataFrame(part, schema).coalesce(1).write.parquet(f"{folder}/in{k}/part={places[k]}")
                places[k] += 1
        scan_pages.start(stream(spark, f"{folder}/in0", scan_pages.SCANS), stream(spark, f"{folder}/in1", scan_pages.PAGES), f"{folder}/out", f"{folder}/ck").awaitTermination()
    got = scan_pages.final_matches(spark, f"{folder}/out", spark.createDataFrame(scans, scan_pages.SCANS)).collect()
    assert sorted((r.scan_id, -1 if r.page_id is None else r.page_id) for r in got) == sorted((s, -1 if p is None else p) for s, found in want.items() for p in found)
    assert spark.read.parquet(f"{folder}/out/matches").where("page_id is null").count() > 3  # reported before the end
