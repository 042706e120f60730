"""Builders for small test input tables. All customers, amounts and texts are synthetic."""

import math
import random
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.books import build_workbook_from_rows
from tierwise import schema

START_TIME = datetime(2025, 1, 1, tzinfo=UTC)

CATALOG = (
    {"product": "acct_standard", "product_family": "account", "in_report": True},
    {"product": "acct_child", "product_family": "account", "in_report": True},
    {"product": "ACCT_STANDARD", "product_family": "Account", "in_report": True},
    {"product": "wealth", "product_family": "account", "in_report": True},
    {"product": "card_prestige", "product_family": "", "in_report": True},
    {"product": "inv_savings", "product_family": "it's \\ odd", "in_report": True},
    {"product": "inv_fund", "product_family": "it's \\ odd", "in_report": False},
    {"product": "sav_basic", "product_family": None, "in_report": True},
    {"product": "loan_withdrawn", "product_family": "financing", "in_report": False},
)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def hours_after_start(hours: float) -> datetime:
    """Return the timestamp the given number of hours after `START_TIME`."""
    return START_TIME + timedelta(hours=hours)


def make_sheet_table(rows: Sequence[Mapping]) -> pa.Table:
    """Build an Arrow sheet table, defaulting to sequential row numbers and nulls elsewhere."""
    return _make_table(
        [{"sheet_row": i, **row} for i, row in enumerate(rows, 1)], schema.ROW_TYPES
    )


def make_updates_table(rows: Sequence[Mapping]) -> pa.Table:
    """Build an Arrow updates table, defaulting to sequential IDs sent at `START_TIME`."""
    numbered_rows = [
        {"update_id": i, "sent_at": START_TIME, **row} for i, row in enumerate(rows, 1)
    ]
    return _make_table(numbered_rows, schema.UPDATE_TYPES)


def make_sheet(spark: SparkSession, rows: Sequence[Mapping]) -> DataFrame:
    return spark.createDataFrame(make_sheet_table(rows))


def make_updates(spark: SparkSession, rows: Sequence[Mapping]) -> DataFrame:
    return spark.createDataFrame(make_updates_table(rows))


def write_inputs(
    input_dir: Path,
    rows: Sequence[Mapping],
    updates: Sequence[Mapping] = (),
    catalog: Sequence[Mapping] = CATALOG,
) -> str:
    """Write the input tables to `input_dir` as Parquet and return the directory path."""
    input_dir.mkdir(exist_ok=True)
    pq.write_table(make_sheet_table(rows), input_dir / "portfolio_rows.parquet")
    pq.write_table(make_updates_table(updates), input_dir / "portfolio_updates.parquet")
    pq.write_table(
        _make_table(catalog, schema.CATALOG_TYPES),
        input_dir / "product_catalog.parquet",
    )
    return str(input_dir)


def make_edge_case_inputs(num_rows: int = 400) -> tuple[list[dict], list[dict]]:
    """Generate sheet rows and updates containing nulls, NaNs, ties and duplicates.

    The data is skewed: one customer, one desk and one wealth value each account for about a
    third of the rows.
    """
    rng = random.Random(7)
    rows = [_make_edge_case_row(rng) for _ in range(num_rows)]
    rows += rng.choices(rows, k=num_rows // 10)
    row_numbers = rng.sample(range(-(2**61), 2**61), len(rows))
    updates = [
        {
            **_make_edge_case_row(rng),
            "update_id": 1000 - i,
            "changed_at": rng.choice(
                [
                    None,
                    hours_after_start(0),
                    hours_after_start(rng.randrange(-24, 200, 12)),
                ]
            ),
            "sent_at": hours_after_start(rng.randrange(0, 240, 12)),
        }
        for i in range(num_rows // 2)
    ]
    updates += [updates[0]] * (num_rows // 4) + rng.choices(updates, k=num_rows // 10)
    rng.shuffle(updates)
    return [
        {**row, "sheet_row": row_number} for row, row_number in zip(rows, row_numbers)
    ], updates


def write_edge_case_archive(input_dir: Path) -> None:
    """Write an edge-case workbook archive with shuffled, missing, extra and duplicate headers."""
    rng, (rows, _) = random.Random(8), make_edge_case_inputs()
    files = {
        "in order.xlsx": build_workbook_from_rows(schema.SHEET_COLUMNS, rows[:150])
    }
    for i in range(5):
        headers = [*rng.sample(schema.SHEET_COLUMNS, 70), "wealth", "Wealth", "remarks"]
        files[f"{'aZ'[i % 2]} [{i}].xlsx"] = build_workbook_from_rows(
            headers, rows[150 + i :: 5]
        )
    files["copy.xlsx"] = files["ignored.XLSX"] = files["a [0].xlsx"]
    files["cut.xlsx"] = files["copy.xlsx"][:500]
    files["header only.xlsx"] = build_workbook_from_rows(["age"], [])
    archive = pa.table({"file_name": list(files), "content": list(files.values())})
    pq.write_table(archive, input_dir / "workbook_files.parquet")


def _make_edge_case_row(rng: random.Random) -> dict:
    def maybe_edge_case(typical_value, *edge_cases):
        return rng.choice([None, *edge_cases]) if rng.random() < 0.2 else typical_value

    def random_amount():
        return round(rng.lognormvariate(7, 3), 2)

    return {
        "customer_id": maybe_edge_case(
            rng.choice([7, rng.randrange(40), rng.randrange(2**55, 2**56)])
        ),
        "tenure": maybe_edge_case(rng.randrange(1, 60), 9999, 0),
        "age": maybe_edge_case(
            float(rng.randrange(16, 50)), 0.0, -1.0, 30.0, 30.5, 120.0, 121.0, math.nan
        ),
        "wealth": maybe_edge_case(
            rng.choice([1000.0, random_amount(), random_amount()]),
            0.0,
            -0.0,
            -5.5,
            math.nan,
        ),
        "income": maybe_edge_case(random_amount(), 0.0, math.nan),
        "income_level": maybe_edge_case(rng.randrange(3), rng.randrange(10**9)),
        "spend_text": maybe_edge_case(
            f" € {random_amount():,.2f} ",
            " € - ",
            "",
            "nan",
            "1e999",
            "Euro 5",
            "\xa01.234,5\t",
            "1 2",
        ),
        **{
            name: maybe_edge_case(rng.choice([0.0, 0.0, random_amount()]), math.nan)
            for name in schema.AMOUNTS
        },
        **{
            column: maybe_edge_case(round(rng.random(), 2), math.nan)
            for column in schema.SCORES
        },
        "score_daily": maybe_edge_case(0.1),
        "phase": maybe_edge_case(float(rng.randrange(1, 7))),
        **{
            flag: rng.choices([0, 1, 2, -1, None], [85, 9, 2, 1, 3])[0]
            for flag in schema.FLAGS
        },
        "card_prestige": 0,
        **{
            column: maybe_edge_case(rng.randrange(4))
            for column in schema.HOUSEHOLD_COUNTS
        },
        "household_type": maybe_edge_case(
            "couple", "Couple ", "", "単身", "😀", "～", "<a & b>\r\n"
        ),
        "outflows": maybe_edge_case(random_amount(), 0.0),
        "portfolio_code": maybe_edge_case(
            rng.choice(["R00", *(f"D{rng.randrange(60)}",) * 2]), "r00", ""
        ),
    }


def _make_table(rows: Sequence[Mapping], column_types: Mapping[str, str]) -> pa.Table:
    arrow_schema = pa.schema(
        {column: _ARROW_TYPES[sql_type] for column, sql_type in column_types.items()}
    )
    return pa.Table.from_pylist(list(rows), arrow_schema)
