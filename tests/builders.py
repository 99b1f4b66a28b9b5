"""Test data builders for the input tables. All pages, posts and model replies are synthetic."""

import json
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from moodtape.settings import ASPECTS
from tests.compare import collect_rows

_TEXT = pa.string()
_LONG = pa.int64()
_INT = pa.int32()
_DOUBLE = pa.float64()
_INSTANT = pa.timestamp("us", "UTC")


def _build_schema(string_columns: str, **typed_columns: pa.DataType) -> pa.Schema:
    return pa.schema({**dict.fromkeys(string_columns.split(), _TEXT), **typed_columns})


# Schemas of the input files as written by upstream systems, without the lineage columns added during ingestion.
INPUT_SCHEMAS = {
    "feed_polls": _build_schema(
        "feed asset payload",
        poll_id=_LONG,
        interval_end=_INSTANT,
        fetched_at=_INSTANT,
        http_status=_INT,
    ),
    "news_articles": _build_schema(
        "source title author description url published_at uploaded_at asset"
    ),
    "social_posts": _build_schema(
        "id author author_display_name content url lang card_url card_title card_description card_provider asset",
        created_at=_INSTANT,
        tags=pa.list_(_TEXT),
    ),
    "price_ticks": _build_schema("asset price polled_at"),
    "search_interest": _build_schema(
        "asset", observed_at=pa.timestamp("us"), interest=_DOUBLE
    ),
    "blacklisted_urls": _build_schema("url"),
    "domain_strategies": _build_schema("domain strategies", seq=_LONG),
    "page_captures": _build_schema(
        "url strategy body",
        capture_id=_LONG,
        attempt=_INT,
        status_code=_INT,
        captured_at=_INSTANT,
    ),
    "url_text": _build_schema(
        "url text status_code success retry_count scraping_method"
    ),
    "model_replies": _build_schema(
        "article_url asset model_version reply error_class error_message",
        call_id=_LONG,
        batch_id=_LONG,
        called_at=_INSTANT,
        elapsed_s=_DOUBLE,
    ),
    "article_sentiments": _build_schema(
        "article_url model_version raw_analysis asset",
        overall_sentiment=_DOUBLE,
        confidence_score=_DOUBLE,
        scored_at=_INSTANT,
        sentiment_aspects=pa.struct(
            dict.fromkeys(
                ASPECTS, pa.struct({"sentiment": _DOUBLE, "relevant": pa.bool_()})
            )
        ),
    ),
    "processing_metrics": _build_schema(
        "",
        run_date=pa.date32(),
        total_articles=_LONG,
        successful_scrapes=_LONG,
        failed_scrapes=_LONG,
        avg_processing_time=_DOUBLE,
        errors=pa.list_(pa.struct({"error_type": _TEXT, "count": _LONG})),
        source_stats=pa.list_(pa.struct({"source": _TEXT, "success_rate": _DOUBLE})),
    ),
}

ARTICLE_TEXT = "A story that is long enough to count as an article."
GOOD_REPLY = '{"overall_sentiment": 0.6, "confidence_score": 0.9}'


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Append one Parquet file of rows to each named table in ``data_dir``."""
    for name, rows in tables.items():
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        file_path = table_dir / f"{len(list(table_dir.iterdir())):03d}.parquet"
        pq.write_table(pa.Table.from_pylist(rows, INPUT_SCHEMAS[name]), file_path)
    return str(data_dir)


def create_df(
    spark: SparkSession, ddl: str, rows: list[tuple] | list[dict]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts, treating naive datetimes as UTC."""
    schema = StructType.fromDDL(ddl)
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def evaluate(
    spark: SparkSession, expression: Column, values: list, data_type: str = "string"
) -> list:
    """Evaluate ``expression`` for each of ``values``, supplied in a column named ``value``."""
    indexed_df = create_df(
        spark, f"number int, value {data_type}", list(enumerate(values))
    )
    return [
        result
        for _, result in collect_rows(
            indexed_df.select("number", expression.alias("result"))
        )
    ]


def at(hours: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return a datetime offset from the start of the day before the default ``as_of``."""
    return datetime(2024, 1, 30) + timedelta(hours=hours, **timedelta_kwargs)


def page(text: str = ARTICLE_TEXT) -> str:
    return f"<html><!--{'x' * 1000}--><nav>Menu</nav><article><p>{text}</p></article></html>"


def poll(poll_id: int, feed: str, payload: object, **fields: object) -> dict:
    raw_payload = payload if isinstance(payload, str | None) else json.dumps(payload)
    defaults = {
        "asset": "coin",
        "interval_end": at(13),
        "fetched_at": at(13, minutes=5),
        "http_status": 200,
    }
    return {
        "poll_id": poll_id,
        "feed": feed,
        "payload": raw_payload,
        **defaults,
        **fields,
    }


def listing(url: str | None, **fields: object) -> dict:
    defaults = {
        "asset": "coin",
        "title": "Coin climbs",
        "published_at": str(at(9)),
        "uploaded_at": str(at(13)),
    }
    return {"url": url, **defaults, **fields}


def post(post_id: str, **fields: object) -> dict:
    defaults = {
        "author": "ann",
        "author_display_name": "",
        "content": "",
        "lang": "en",
        "tags": [],
        "asset": "coin",
    }
    return {
        "id": post_id,
        "url": f"https://social.test/{post_id}",
        "created_at": at(10),
        **defaults,
        **fields,
    }


def tick(timestamp: datetime | str, price: object, asset: str = "coin") -> dict:
    return {
        "asset": asset,
        "price": str(price),
        "polled_at": timestamp if isinstance(timestamp, str) else timestamp.isoformat(),
    }


def interest_reading(
    timestamp: datetime, interest: float | None, asset: str = "coin"
) -> dict:
    return {"asset": asset, "observed_at": timestamp, "interest": interest}


def strategy(seq: int, domain: str, strategy_name: str | None) -> dict:
    return {"seq": seq, "domain": domain, "strategies": strategy_name}


def capture(
    url: str,
    strategy_name: str,
    attempt: int = 1,
    body: str | None = page(),
    status: int | None = 200,
) -> dict:
    return {
        "url": url,
        "strategy": strategy_name,
        "attempt": attempt,
        "body": body,
        "status_code": status,
        "captured_at": at(),
    }


def scraped(url: str, text: str | None = ARTICLE_TEXT, **fields: object) -> dict:
    defaults = {
        "status_code": "200",
        "success": "True",
        "retry_count": "1",
        "scraping_method": "requests",
    }
    return {"url": url, "text": text, **defaults, **fields}


def model_call(
    url: str, reply: str | None = GOOD_REPLY, batch_id: int = 1, **fields: object
) -> dict:
    defaults = {
        "asset": "coin",
        "called_at": at(20),
        "elapsed_s": 1.0,
        "model_version": "v1",
    }
    return {
        "article_url": url,
        "reply": reply,
        "batch_id": batch_id,
        **defaults,
        **fields,
    }


def error(
    url: str, error_class: str, message: str | None = None, **fields: object
) -> dict:
    return model_call(
        url, None, error_class=error_class, error_message=message, **fields
    )


def score(
    timestamp: datetime,
    sentiment: float | None,
    url: str = "https://news.test/a",
    **fields: object,
) -> dict:
    defaults = {"asset": "coin", "confidence_score": 0.5, "model_version": "v1"}
    return {
        "article_url": url,
        "scored_at": timestamp,
        "overall_sentiment": sentiment,
        **defaults,
        **fields,
    }


def batch(
    run_date: date,
    failed: int = 0,
    total: int = 10,
    seconds: float | None = 1.0,
    **fields: object,
) -> dict:
    counts = {
        "total_articles": total,
        "successful_scrapes": total - failed,
        "failed_scrapes": failed,
    }
    return {"run_date": run_date, "avg_processing_time": seconds, **counts, **fields}


def assign_ids(id_column: str, rows: list[dict]) -> list[dict]:
    """Return the rows with sequential IDs in ``id_column``, starting at 1."""
    return [{**row, id_column: row_id} for row_id, row in enumerate(rows, 1)]
