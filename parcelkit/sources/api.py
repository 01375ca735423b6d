"""Records-API page scan as a Spark data source, for batch reads and for streams.

Pages are fetched in parallel by the executors and never pass through the Spark
driver. Every fetch attempt becomes one row shaped like ``roll_pages`` (page_id,
source, page_no, fetched_at, http_status, body). A page is asked for until an
answer is good (status 200 and one JSON document with a features array), up to
``attempts`` times; a page without a good answer fails the scan.

How far the source reaches is best asked of the source itself: ``count_url`` answers
with the number of its rows, as a SQL API does for a count query, and ``page_rows`` of
them make a page. Pages may then be empty without ending anything. Without
``count_url``, ``readers`` partitions take turns at the pages, and each goes on until
``end_after`` of its pages in a row hold nothing. With ``pages`` only that many pages are
read, one partition each, and ``page_attempts`` reports those without a good answer.

    spark.dataSource.register(RecordsApiPages)
    pages = (spark.read.format("parcelkit_api_pages").option("source", "properties")
             .option("url", "https://host/sql?q=SELECT * FROM t ORDER BY id LIMIT 5000 OFFSET {offset}")
             .option("count_url", "https://host/sql?q=SELECT count(*) FROM t").option("page_rows", "5000").load())

As a stream (``readStream``, which needs ``count_url``) its offsets are page numbers: a stopped
stream goes on at the page it had reached, and a last page that has grown is read again.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import time
from collections.abc import Iterator

from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

PAGE_SCHEMA = "page_id bigint, source string, page_no int, fetched_at timestamp, http_status int, body string"


def fetch(url: str, timeout: float) -> tuple[int, str]:
    """(status, body text) of one GET; errors become their status (or 599) and message."""
    import urllib.error
    import urllib.request

    try:
        with urllib.request.urlopen(url, timeout=timeout) as response:
            status = getattr(response, "status", None) or 200
            return int(status), response.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as err:
        return int(err.code), err.read().decode("utf-8", errors="replace")
    except (urllib.error.URLError, OSError) as err:
        return 599, str(err)


def fetch_id(source: str, page_no: int, fetched_at: dt.datetime, attempt: int) -> int:
    """A stable 63-bit id of one fetch attempt."""
    digest = hashlib.sha1(f"{source}|{page_no}|{fetched_at.isoformat()}|{attempt}".encode()).digest()
    return int.from_bytes(digest[:8], "big") >> 1


def features_of(status: int, body: str) -> list | None:
    """The features of a good answer, None for any other."""
    def reject(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    try:
        document = json.loads(body, parse_constant=reject) if status == 200 else None
    except (ValueError, RecursionError):
        return None
    features = document.get("features") if isinstance(document, dict) else None
    return features if isinstance(features, list) else None


def first_number(document: object) -> int | None:
    """The first whole number anywhere in a JSON document: the answer to a count query."""
    if isinstance(document, int) and not isinstance(document, bool):
        return document
    inner = document.values() if isinstance(document, dict) else document if isinstance(document, list) else []
    return next((number for number in map(first_number, inner) if number is not None), None)


class Api:
    """Asks one source for its pages and its size, as the options say."""

    def __init__(self, options: dict[str, str]) -> None:
        self.url = options["url"]
        self.source = options.get("source", "properties")
        self.first = int(options.get("first_page", "1"))
        self.count_url = options.get("count_url")
        self.page_rows = int(options.get("page_rows", "1000"))
        self.attempts = max(1, int(options.get("attempts", "3")))
        self.timeout = float(options.get("timeout", "60"))
        self.backoff = float(options.get("backoff_seconds", "2"))

    def rows(self) -> int:
        """The number of rows that the source holds now."""
        for attempt in range(self.attempts):
            self.wait(attempt)
            status, body = fetch(self.count_url, self.timeout)
            try:
                count = first_number(json.loads(body)) if status == 200 else None
            except ValueError:
                count = None
            if count is not None:
                return count
        raise RuntimeError(f"{self.source} did not say how many rows it has; the last status was {status}")

    def pages(self, rows: int) -> int:
        return -(-rows // self.page_rows)

    def wait(self, attempt: int) -> None:
        if attempt:
            time.sleep(self.backoff * (2 ** (attempt - 1)))

    def ask(self, page_no: int) -> tuple[list[tuple], list | None]:
        """One row per attempt at a page, and the features of its good answer."""
        position = page_no - self.first
        url = self.url.format(page_no=page_no, offset=position * self.page_rows, source=self.source)
        answers = []
        for attempt in range(self.attempts):
            self.wait(attempt)
            fetched_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
            status, body = fetch(url, self.timeout)
            answers.append((fetch_id(self.source, page_no, fetched_at, attempt), self.source, page_no, fetched_at, status, body))
            if (features := features_of(status, body)) is not None:
                return answers, features
        return answers, None

    def need(self, page_no: int) -> list[tuple]:
        """The attempts at a page that must have a good answer."""
        answers, features = self.ask(page_no)
        if features is None:
            raise self.unanswered(page_no, answers)
        return answers

    def unanswered(self, page_no: int, answers: list[tuple]) -> Exception:
        return RuntimeError(f"page {page_no} of {self.source} has no good answer after {self.attempts} attempts; the last status was {answers[-1][4]}")


class PageReader(DataSourceReader):
    def __init__(self, options: dict[str, str]) -> None:
        self.api = Api(options)
        self.limit = int(options["pages"]) if "pages" in options else None
        self.readers = max(1, int(options.get("readers", "8")))
        self.end_after = max(1, int(options.get("end_after", "10")))

    def partitions(self) -> list[InputPartition]:
        count = self.limit
        if count is None:
            count = self.api.pages(self.api.rows()) if self.api.count_url else self.readers
        return [InputPartition(page_no) for page_no in range(self.api.first, self.api.first + count)]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        page_no = int(partition.value)
        if self.limit is not None:
            yield from self.api.ask(page_no)[0]
        elif self.api.count_url:
            yield from self.api.need(page_no)
        else:
            yield from self.to_the_end(page_no)

    def to_the_end(self, page_no: int) -> Iterator[tuple]:
        """Every ``readers``-th page. After an empty page, pages may be empty or without a good answer because
        they lie beyond the end; they are held back until features follow."""
        held: list[tuple[int, list[tuple], bool]] = []
        while len(held) < self.end_after:
            answers, features = self.api.ask(page_no)
            held.append((page_no, answers, features is None))
            if features or held[0][2]:
                for number, earlier, failed in held:
                    if failed:
                        raise self.api.unanswered(number, earlier)
                    yield from earlier
                held = []
            page_no += self.readers


class PageStreamReader(DataSourceStreamReader):
    """Offsets hold the number of complete pages and the rows that the source had."""

    def __init__(self, options: dict[str, str]) -> None:
        self.api = Api(options)
        if not self.api.count_url:
            raise ValueError("a stream of pages needs the option count_url")

    def initialOffset(self) -> dict:
        return {"page": 0, "rows": 0}

    def latestOffset(self) -> dict:
        rows = self.api.rows()
        return {"page": rows // self.api.page_rows, "rows": rows}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return [InputPartition(self.api.first + page) for page in range(start["page"], self.api.pages(end["rows"]))]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        yield from self.api.need(int(partition.value))


class RecordsApiPages(DataSource):
    """Data source ``parcelkit_api_pages``: one row per fetch attempt of each page."""

    @classmethod
    def name(cls) -> str:
        return "parcelkit_api_pages"

    def schema(self) -> str:
        return PAGE_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return PageReader(self.options)

    def streamReader(self, schema) -> DataSourceStreamReader:
        return PageStreamReader(self.options)

