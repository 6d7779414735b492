"""Small synthetic input tables. All rows are generated for the tests, including the corrupted CSV lines."""

from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from spendstrata.sources.exports import EXPORT_HEADER
from spendstrata.sources.tables import SCHEMAS

INT_MAX = 2**31 - 1

ALL_SCHEMAS = {
    **SCHEMAS,
    "lineitem": "l_orderkey bigint, l_partkey bigint, l_extendedprice double, l_discount double",
    "orders": "o_orderkey bigint, o_custkey bigint",
    "customer": "c_custkey bigint, c_nationkey int, c_mktsegment string",
    "part": "p_partkey bigint, p_type string",
    "nation": "n_nationkey int, n_regionkey int",
    "region": "r_regionkey int, r_name string",
    "embeddings": "vec_id bigint, embedding floats, label int",
}
_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "floats": pa.list_(pa.float32()),
}


def make_arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    fields = [field.split() for field in ALL_SCHEMAS[name].split(", ")]
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in fields])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), output_dir / f"{name}.parquet")
    return str(output_dir)


def write_shuffled_copy(
    data_dir: str, name: str, output_dir: Path, n_files: int
) -> str:
    """Copy a table into ``output_dir`` with its rows shuffled and split across ``n_files`` files."""
    table = pq.read_table(Path(data_dir) / f"{name}.parquet")
    (output_dir / f"{name}.parquet").mkdir(parents=True)
    for file_no, indices in enumerate(
        np.array_split(np.random.default_rng(5).permutation(len(table)), n_files)
    ):
        pq.write_table(
            table.take(indices),
            output_dir / f"{name}.parquet" / f"part-{file_no}.parquet",
        )
    return str(output_dir)


def generate_three_cluster_spends(
    n_rows: int, seed: int = 0, spread: float = 0.45
) -> list[list[int]]:
    """Generate spends around three centroids; row ``i`` belongs to cluster ``i % 3``."""
    centroids = np.array(
        [
            [9000, 2000, 2500, 4000, 400, 900],
            [1500, 7000, 9000, 600, 3500, 800],
            [600, 400, 500, 200, 60, 90],
        ]
    )
    noise = np.random.default_rng(seed).lognormal(0, spread, (n_rows, 6))
    return (centroids[np.arange(n_rows) % 3] * noise).astype(int).tolist()


def generate_imbalanced_clusters(
    large_size: int, spread: float, seed: int
) -> list[list[int]]:
    """Generate two large, dense clusters of distinct spends, with eight four-row clusters between them."""
    rng = np.random.default_rng(seed)
    large = [
        rng.normal(centre, spread, (large_size, 6))
        for centre in ([10, 8, 8, 10, 7, 8], [8, 10, 10, 8, 10, 9])
    ]
    small = [
        rng.normal(rng.normal([9, 9, 9, 9, 8.5, 8.5], 0.5), spread, (4, 6))
        for _ in range(8)
    ]
    return np.rint(np.exp(np.vstack(large + small))).astype(int).tolist()


def make_account_rows(spends: list[list[int]]) -> list[tuple]:
    return [
        (2**33 + 7 * i, 2 if i % 3 == 1 else 1, 1 + i % 5 % 3, *row)
        for i, row in enumerate(spends)
    ]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    base_accounts = make_account_rows(generate_three_cluster_spends(90))
    ids = [row[0] for row in base_accounts]
    accounts = base_accounts + [
        (1, 1, 3, 0, 0, 0, 0, 0, 0),
        (2, 1, 3, 0, 0, 0, 0, 0, 0),
        (3, 9, 99, INT_MAX, INT_MAX, 5, 0, 7, 8),
        (-4, 0, 0, 100, 200, 300, 400, 500, 600),
        (5, 0, 0, 100, 200, 300, 400, 500, 600),
        (6, -1, 0, 100, 200, 300, 400, 500, 600),
        (7, None, 1, 10, 20, 30, 40, 50, 60),
        (8, None, 1, 10, 20, 30, 40, 50, 60),
        (9, 0, 1, 10, 20, 30, 40, 50, 60),
        (10, 2, None, -5, None, 0, 40, -1, 60),
        (11, *[None] * 8),
        (12, *[None] * 8),
        (13, 2, 2, 50, 60, 70, 80, 90, -100),
        (14, 1, 4, 700, 10, 10, 900, 10, 10),
        (15, 2, 4, 701, 10, 10, 900, 10, 11),
        (16, 2, 3, 5, 900, 900, 5, 5, 5),
    ]
    segments = [
        (account, i % 3 // 2, i % 3, None if i % 11 == 0 else i % 4)
        for i, account in enumerate(ids[5:], 5)
    ]
    segments += [
        (1, 0, -1, 7),
        (2, 0, -1, 7),
        (3, 5, None, 9),
        (-4, 1, 1, 8),
        (5, 1, 1, 8),
        (7, 0, 0, 0),
    ]
    segments += [
        (14, 6, None, 6),
        (15, 6, None, 6),
        (16, None, None, 5),
        (404, 1, 2, 3),
    ]
    return {
        "account_spend": accounts,
        "account_segments": segments,
        "segment_prototypes": [
            (1, 0, 1000, 1000, 1000, 1000, 1000, 1000),
            (2, 1, 5000, 2000, 2000, 2000, 400, 500),
            (2, 0, 5000, 2000, 2000, 2000, 400, 500),
            (3, 0, 9000, 3000, 4000, 3000, 800, 1600),
            (3, 1, 2000, 7000, 8000, 800, 2700, 800),
            (3, 5, 700, 600, 800, 300, 100, 0),
            (4, 0, 3000, 3000, 3000, 3000, 3000, 3000),
            (4, 1, 0, INT_MAX, 0, INT_MAX, 0, INT_MAX),
        ],
        "segment_reviews": _make_reviews(ids),
        "spend_file_lines": [
            (name, line_no, line)
            for name, lines in make_export_files().items()
            for line_no, line in enumerate(lines, 1)
        ]
        + [
            ("starts_late.csv", 2, EXPORT_HEADER),
            ("starts_late.csv", 3, "1,1,1,1,1,1,1,1"),
        ],
        "invoice_lines": _make_invoice_lines(ids),
        "spend_restatements": _make_restatements(ids),
        "embeddings": _make_embeddings(),
        **_make_order_tables(),
    }


def make_export_files() -> dict[str, list[str]]:
    valid_line = "1,3,10,20,30,40,50,60"
    return {
        "plain.csv": [
            EXPORT_HEADER,
            valid_line,
            valid_line,
            "",
            "2,1,0,0,0,0,0,0",
            "-7,99,1,2,3,4,5,-0",
        ],
        "marked.csv": [
            f"\ufeff{EXPORT_HEADER}\r",
            f"{valid_line}\r",
            "\r",
            f"{valid_line}\r\r",
            f"\ufeff{valid_line}",
        ],
        "twice_marked.csv": [f"\ufeff\ufeff{EXPORT_HEADER}", valid_line],
        "header_only.csv": [EXPORT_HEADER],
        "lower_case.csv": [EXPORT_HEADER.lower(), valid_line, "junk"],
        "no_header.csv": [valid_line, valid_line],
        "own_order.csv": [
            'Milk, "Fresh" ,Region,Channel,Delicassen,Grocery,Frozen,Detergents_Paper',
            '412.50,.5,3,2,7.,3e4,"+1E-2",-0.0',
            *(
                f"{bad},1,1,1,1,1,1,1"
                for bad in ("1e999", "NaN", "Infinity", "1d", "0x10", ".", "e5", "-0.1")
            ),
            "1,1,1.0,1,1,1,1,1",
        ],
        "name_twice.csv": [EXPORT_HEADER.replace("Milk", "Fresh"), valid_line],
        "fields.csv": [
            EXPORT_HEADER,
            '  "1" , 2,"0000000000003",4  ,5,6,7,"8"',
            f"1,-2147483648,{INT_MAX},{INT_MAX},1,1,1,1",
            f"1,-2147483648,{INT_MAX},1,1,1,1,1",
            f"1,1,{INT_MAX + 1},,1,1,1,1",
            "1,1,,-1,1,1,1,1",
            '1,1,"",1,1,1,1,1',
            "1,1,   ,1,1,1,1,1",
            ",,,,,,,",
            "1,1,1,1,1,1,1,-1",
            "1,1,1,1,1,1,1",
            "1,1,1,1,1,1,1,1,",
            *(
                f"1,1,{bad},1,1,1,1,1"
                for bad in (
                    "+1",
                    "1.0",
                    "1 2",
                    '" 1"',
                    '"1',
                    "-",
                    "\t1",
                    "１",
                    "1e3",
                    '"2,1"',
                )
            ),
            EXPORT_HEADER,
            " ",
            f"1,1,1,1,1,1,1,{' ' * 50_000}1",
            f"1,1,1,1,1,1,1,{'9' * 50_000}",
        ],
    }


def _make_reviews(ids: list[int]) -> list[tuple]:
    rows = [(account, 3, 1, i % 3) for i, account in enumerate(ids)]
    rows += [(account, 3, 2, 10 - i % 3) for i, account in enumerate(ids[:60])]
    rows += [
        (account, 3, 5, None if i % 9 == 0 else i * i % 4)
        for i, account in enumerate(ids[20:])
    ]
    single_segment = [
        (account, 2, review_no, 1) for account in ids[:4] for review_no in (1, 2)
    ]
    singleton_segments = [(account, 2, 3, i) for i, account in enumerate(ids[:4])]
    low_overlap = [(1, 4, 1, 0), (2, 4, 1, 1), (2, 4, 2, 0), (3, 4, 3, 0)]
    return rows + rows[:25] + single_segment + singleton_segments + low_overlap


def _make_invoice_lines(ids: list[int]) -> list[tuple]:
    rng = np.random.default_rng(1)
    categories = [
        "Fresh",
        " MILK  ",
        "grocery",
        "Frozen",
        "Detergents_Paper",
        "Delicassen",
        "Deposit",
    ]
    rows = []
    for line in range(1500):
        sold_at = datetime(2024, 1, 1) + timedelta(
            hours=int(rng.integers(0, 2 * 365 * 24))
        )
        account = ids[6] if line % 3 == 0 else [*ids[:24], 404, 505][rng.integers(26)]
        booked_at = sold_at + timedelta(hours=int(rng.choice([1, 30, 900])))
        rows.append(
            (
                line,
                account,
                categories[line % 7],
                int(rng.integers(-9_000, 300_000)),
                sold_at,
                booked_at,
                None,
            )
        )
    year_end = datetime(2024, 12, 31, 23, 59, 59, 999_999)
    week = timedelta(hours=168)
    before_dst_change = datetime(2024, 3, 8, 2, 30)
    edge_cases = [
        (ids[7], "Fresh", 100, year_end, year_end + week),
        (ids[7], "Fresh", 0, year_end, year_end + week + timedelta(microseconds=1)),
        (
            ids[7],
            "Milk",
            7,
            before_dst_change,
            before_dst_change + week + timedelta(minutes=30),
        ),
        (ids[8], "Milk", 2**40, year_end, year_end - week),
        (ids[8], "Fresh", 500, datetime(2023, 6, 1), year_end),
        (ids[8], "Fresh", 500, datetime(2027, 6, 1), year_end),
        (1, "Frozen", -250, year_end, year_end),
        (None, "Fresh", 100, year_end, year_end),
        (ids[9], None, 100, year_end, year_end),
        (ids[9], "", None, year_end, year_end),
        (ids[9], "\tFresh", 100, year_end, year_end),
        (ids[9], "Fresh", 100, None, year_end),
    ]
    rows += [
        (9000 + i, *row, 'a "memo",\nover two lines')
        for i, row in enumerate(edge_cases)
    ]
    return rows + rows[::40] + rows[-3:] * 2


def _make_restatements(ids: list[int]) -> list[tuple]:
    rng = np.random.default_rng(2)
    start = datetime(2024, 1, 1)
    rows = []
    for index, spend in enumerate(generate_three_cluster_spends(150, seed=3)):
        account = ids[6] if index % 3 == 0 else [*ids[:40], 505, 606][rng.integers(42)]
        effective = start + timedelta(days=int(rng.integers(0, 200)))
        rows.append(
            (
                index,
                account,
                effective,
                effective + timedelta(days=3),
                index % 13 == 0,
                1,
                3,
                *spend,
            )
        )
    later = datetime(2025, 5, 31, 23, 30)
    values = (1, 3, 10, 20, 30, 40, 50, 60)
    nulls = (None,) * 8
    edge_cases = [
        (ids[50], later, True, *nulls),
        (ids[50], start, False, *values),
        (ids[51], later, True, *nulls),
        (ids[51], later, False, *values),
        (ids[52], start, False, *values),
        (ids[52], later, False, 1, 3, -1, 20, 30, 40, 50, 60),
        (ids[53], later, False, None, *values[1:]),
        (707, later, True, 1, 3, -9, -9, -9, -9, -9, -9),
        (11, later, False, 9, 99, 0, 0, 0, 0, 0, 0),
        (12, later, True, *nulls),
    ]
    rows += [
        (900 + i, account, effective, later, *rest)
        for i, (account, effective, *rest) in enumerate(edge_cases)
    ]
    return rows + rows[::20] + rows[-5:]


def _make_embeddings() -> list[tuple]:
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(10, 64))
    vectors = [(centres[i % 10] + rng.normal(size=64) / 5).tolist() for i in range(120)]
    rows = [
        (i, vector, None if i % 17 == 0 else i % 10) for i, vector in enumerate(vectors)
    ]
    valid = rows[0][1]
    invalid = [
        None,
        [],
        valid[:63],
        [*valid, 1.0],
        *([bad, *valid[1:]] for bad in (None, np.nan, np.inf, -np.inf)),
    ]
    return [
        *rows,
        (500, valid, 3),
        *((600 + i, vector, 1) for i, vector in enumerate(invalid)),
    ]


def _make_order_tables() -> dict[str, list[tuple]]:
    return {
        "region": [(0, "NORTH"), (1, None)],
        "nation": [(0, 0), (1, 1), (2, 9)],
        "customer": [
            (1, 0, "BUILDING"),
            (2, 1, None),
            (3, 2, "HOUSEHOLD"),
            (4, None, "BUILDING"),
            (5, 0, "MACHINERY"),
        ],
        "part": [
            (1, "ECONOMY"),
            (2, "PROMO"),
            (3, "promo"),
            (4, None),
            (5, "STANDARD"),
        ],
        "orders": [(1, 1), (2, 1), (3, 2), (4, 3), (5, 4), (6, None), (7, 5)],
        "lineitem": [
            *[(1, 1, 100.005, 0.045)] * 2,
            (1, 2, -20.0, 0.1),
            (2, 5, 1.005, 0.0),
            (2, 1, None, 0.1),
            (2, 1, float("nan"), 0.1),
            (2, 2, 10.0, float("inf")),
            (3, 3, 50.0, 0.0),
            (3, 4, 50.0, 0.0),
            *((order, 1, 10.0, 0.0) for order in (4, 5, 6, 99)),
            (7, None, 10.0, 0.0),
            (7, 99, 10.0, 0.0),
        ],
    }
