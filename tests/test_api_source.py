"""The API page source fetches every page in parallel and records failed attempts."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from parcelkit.sources.api import RecordsApiPages


def write_pages(folder, pages, rows):
    """Made-up API responses for the test: files that hold the pages and the count of rows."""
    for page_no, numbers in pages.items():
        (folder / f"{page_no}.json").write_text(json.dumps({"features": [{"id": number} for number in numbers]}))
    (folder / "count.json").write_text(json.dumps({"fields": {"count": {"type": "number"}}, "rows": [{"count": rows}]}))
    return {"url": f"file://{folder}/{{page_no}}.json", "count_url": f"file://{folder}/count.json", "page_rows": "2", "attempts": "2", "backoff_seconds": "0"}


def test_empty_pages_in_the_middle_lose_nothing(spark, tmp_path):
    options = write_pages(tmp_path, {1: [1], 2: [2], 3: [], 4: [], 5: [5], 6: [6], 7: [7], 8: [], 9: []}, 18)
    spark.dataSource.register(RecordsApiPages)
    found = spark.read.format("parcelkit_api_pages").options(**options).load()
    assert sorted(r.page_no for r in found.collect()) == [1, 2, 3, 4, 5, 6, 7, 8, 9]
    del options["count_url"]
    found = spark.read.format("parcelkit_api_pages").options(readers="2", end_after="3", **options).load()
    assert sorted(r.page_no for r in found.collect()) == [1, 2, 3, 4, 5, 6, 7]

    # Page 5 fails after the empty page 3, but page 7 shows that it lies within the source.
    (tmp_path / "5.json").unlink()
    with pytest.raises(Exception, match="page 5 of properties has no good answer"):
        found.collect()


@pytest.fixture
def own_output(spark, tmp_path):
    spark.conf.set("parcelkit.output.dir", str(tmp_path / "out"))
    yield
    spark.conf.unset("parcelkit.output.dir")
