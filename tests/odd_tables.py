"""Small input tables filled with the edge cases their schemas allow.

Values are sampled from short lists so that ties, duplicates, nulls and boundary timestamps are
common. All data here, including the malformed text, is synthetic.
"""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallyhouse.plans.prices import feed
from tallyhouse.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}
ABSENT = object()

TICKERS = ["AA", "AA", "AA", "BB", "BB", "CC", "aa", " AA", "", None]
NAMES = [
    "Acme Foods",
    "ACME FOODS, INC.",
    "Acme Foods Inc",
    " Crème Co\n",
    "食品",
    "ab",
    "",
    None,
]
LISTS = [
    '["AA"]',
    '["Q1", "Q2"]',
    '["Q2",null,7,{"b":1,"a":[]}]',
    '[""]',
    "[]",
    '"Q1"',
    "7",
]
LISTS += ['["7"]', "null", '{"k":"Q3"}', '["Q1",]', '["Q3"] x', "NaN", "[", "", None]
# Includes the report cutoffs and a timestamp in New York's daylight saving time gap.
TIMESTAMPS = [
    datetime(2025, *parts) for parts in [(1, 1), (2, 1), (3, 1), (3, 2), (3, 9, 2, 30)]
]
TIMESTAMPS += [
    datetime(2025, *parts) for parts in [(3, 30, 12), (3, 31), (3, 31, 12), (4, 1)]
]
TIMESTAMPS += [
    datetime(2024, 12, 1),
    datetime(2025, 4, 2),
    datetime(2025, 3, 31, 0, 0, 0, 1),
]
CIKS = ["0050000000", "0050000000", "0050000000", "0000000007", 7, None, ABSENT]
FILINGS = ["a1", "a2", "a3", "a4", "a5", "A1", "", None]

ENTRY_VALUES = {
    "CIK": CIKS,
    "ADSH": FILINGS + ["no-facts"],
    "COMPANY_NAME": NAMES[:3] * 3 + NAMES + [{"b": 1, "a": True}],
    "EIN": [12, "012", "+5", "-5", "1.5", " 1", "", "9" * 19, "１", True, None],
    "TIMESTAMP_ACCEPTED": [
        *(
            "2025-03-09 02:30:00",
            "2024-01-05T10:00:00.25Z",
            "2024-01-05T10:00:00-05:00",
        ),
        *(
            "2024-01-05",
            "2024-01-05 25:00:00",
            "2024-01-05 10:00",
            "2024-02-30 10:00:00",
        ),
        *(
            "05-jAN-2024 10:00:00.1234567",
            "01/05/2024T10:00:00+0100",
            "01/05/2024",
            "now",
            5,
        ),
    ],
    "FILED_DATE": ["2024-01-05", "2024-01-12", "2024-06-30", "2024-07-01"] * 3
    + [
        "2024-1-5",
        "2024-01-05\n",
        "31-Apr-2024",
        "29-FEB-2024",
        "13/01/2024",
        "1/5/2024",
        None,
    ],
    "FORM_TYPE": ["10-K", "10-K", "10-Q", "10-Q", "10-k", "8-K", None],
    "FISCAL_PERIOD": ["FY", ["Q1"], ABSENT],
    "FISCAL_YEAR": ["2024", 2024, None],
    "cik": ["lower", ABSENT, ABSENT],
}
FACT_VALUES = {
    "CIK": CIKS,
    "ADSH": FILINGS + ["no-entry"],
    "MEASURE_DESCRIPTION": ["Net sales"] * 6
    + ["NET SALES", "Net sales ", "Cost of sales", "Net income", "", None]
    + ["Earnings per share", "EARNINGS PER SHARE", "Earnings per share "],
    "TAG": ["NetSales", "Other", "", None],
    "UNIT_OF_MEASURE": ["USD", "USD", "USD", None],
    "VALUE": ["100", "120.5", 130, "2.5E2", " 40 ", "+7", ".5", "9."] * 2
    + [12345678.5, "[1, 2]", "0", "-5", "1e999", "NaN", "1,250", "1d", "\t4", "", None],
    "REPORT": [2, "2", "two", None],
    "STATEMENT": ["Income Statement", "Income Statement", "Equity", None],
    "PERIOD_START_DATE": ["2023-01-01", "2023-01-01", "2023-10-01", "", None],
    "PERIOD_END_DATE": [
        *(
            "2022-12-31",
            "2022-12-03",
            "2023-03-31",
            "2023-03-02",
            "2023-06-30",
            "2023-09-30",
        ),
        *("2023-12-31", "2023-12-31", "2023-02-30", ABSENT),
    ],
    "COVERED_QTRS": [1, 1, 1, "1", 4, 4, 0, 2, "four", None],
    "METADATA": [
        None,
        ABSENT,
        '{"ProductOrService":"Tea"}',
        {"ProductOrService": " Tea "},
    ]
    * 4
    + [
        '{"ProductOrService":"Tea\\t"}',
        '{"ProductOrService":7}',
        '{"ProductOrService":null}',
    ]
    + [
        '{"ProductOrService":""}',
        '{"ProductOrService":"Jam","Geography":"Île"}',
        '{"é":1,"Z":2}',
    ]
    + ["{}", "null", "[]", '"x"', "", "{broken", '{"ProductOrService":"Jam"} x'],
    "ORIGIN": [
        {"tool": "é", "page": 5},
        {"page": "07"},
        {"Page": 1},
        '{"page":3}',
        [],
        ABSENT,
    ],
    "FOOTNOTES": [
        [" a ", "b"],
        [{"b": 1, "a": 2}],
        [None],
        [],
        '["a"]',
        {"0": "a"},
        ABSENT,
    ],
}
NON_OBJECT_JSON = [
    "[]",
    "null",
    '"beat"',
    "7",
    "{}",
    "",
    "{broken",
    '{"CIK":"0050000000"} x',
    '""',
]
NON_OBJECT_JSON += [
    '[{"CIK":"1"}]',
    "{'CIK':'1'}",
    '{"CIK":"1","X":NaN}',
    '{"CIK":"1"},"x":1',
]
CSV_TEXTS = [
    "S1",
    "S2",
    "AA",
    "",
    '""',
    " pad ",
    '"x,y"',
    '"q ""z"""',
    'mid"quote',
    "es\\,c",
]
CSV_TEXTS += ['"two\n\nlines"', '"b\\s"', "a\\\nb", '\\"a', "\\\\", "é\r", '"\\"']
CSV_LISTS = ['["A"]', '"[""A"", 1]"', '"{""b"":1,""a"":null}"', "null", "7", ""] * 4
CSV_LISTS += ['["A"', '["A"]]', "1 2", " ", '"[1,]"', "NaN"]


def write_edge_case_tables(output_dir: Path, seed: int = 1, empty: bool = False) -> str:
    """Write all input tables as Parquet (schema only if `empty`) and return the directory."""
    for name, rows in _EdgeCaseRowGenerator(seed).tables().items():
        columns = (column.split() for column in SCHEMAS[name].split(", "))
        schema = pa.schema({column: _ARROW_TYPES[dtype] for column, dtype in columns})
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        pq.write_table(
            schema.empty_table() if empty else table, output_dir / f"{name}.parquet"
        )
    return str(output_dir)


class _EdgeCaseRowGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def tables(self) -> dict[str, list[tuple]]:
        users = ["ann", "bob", "Ann", "svc"]
        roles = ["reader", "writer", "idle"]
        privilege = (
            roles[:2],
            ["USAGE", "MODIFY"],
            ["DATABASE"],
            ["company_data", "other"],
        )
        period = (TIMESTAMPS, TIMESTAMPS + [None] * 3)
        requests = self.numbered(
            200, TIMESTAMPS, users + [None], *([*p, *p, None] for p in privilege)
        )
        return {
            "company_files": self.company_files(),
            "filing_files": self.filing_files(),
            "company_metadata": self.companies(),
            "sec_filings_index": self.documents(70, ENTRY_VALUES),
            "sec_filings_attributes": self.documents(1500, FACT_VALUES),
            "stock_price_timeseries": self.prices(),
            "job_log": self.job_log(),
            "snapshot_log": self.snapshot_log(),
            "role_members": self.draw(40, users, roles, *period),
            "role_grants": self.draw(30, *privilege, *period),
            "access_requests": requests + requests[::3],
        }

    def draw(self, num_rows: int, *choices: list) -> list[tuple]:
        return [tuple(map(self.random.choice, choices)) for _ in range(num_rows)]

    def numbered(self, num_rows: int, *choices: list) -> list[tuple]:
        return [
            (row_id, *row) for row_id, row in enumerate(self.draw(num_rows, *choices))
        ]

    def document(self, field_values: dict[str, list]) -> str:
        sampled = {
            key: self.random.choice(choices) for key, choices in field_values.items()
        }
        return json.dumps(
            {key: value for key, value in sampled.items() if value is not ABSENT}
        )

    def documents(self, count: int, field_values: dict[str, list]) -> list[tuple]:
        docs = [self.document(field_values) for _ in range(count)] + NON_OBJECT_JSON
        arrival_times = [datetime(2023, 6, 1), datetime(2024, 1, 1), *TIMESTAMPS[:5]]
        docs += docs[::7]
        docs[::5] = [doc.replace('"005', '"\\u00300\\u0035') for doc in docs[::5]]
        return [
            (i, None, self.random.choice(arrival_times), doc)
            for i, doc in enumerate(docs)
        ]

    def companies(self) -> list[tuple]:
        ids = [f"c{i}" for i in range(30)] + ["", "É", None]
        tickers = TICKERS + [f"T{i}" for i in range(15)]
        attrs = (
            ["x", None],
            ["Equity"],
            ["X1", "X2", "", None],
            ["x"],
            ["Active", "ACTIVE", None],
        )
        rows = self.draw(
            35, ids, NAMES, ["S1", "S3", None], tickers, *attrs, LISTS, LISTS, LISTS
        )
        return rows + rows[::9]

    def prices(self) -> list[tuple]:
        days = [date(2023, 12, 20) + timedelta(days=offset) for offset in range(45)]
        metrics = [feed.CLOSE, feed.VOLUME] * 4 + [
            feed.OPEN,
            feed.HIGH,
            feed.LOW,
            "volume",
            None,
        ]
        values = [10.0, 10.0, 12.5, 8.0, 11.0, 9.75] * 4 + [
            200.0,
            0.0,
            -1.0,
            inf,
            nan,
            None,
        ]
        rows = self.draw(
            2500, TICKERS + ["ZZ"], days + [None], metrics, values, [0, 0, 23, 24, 50]
        )
        midnight = datetime.min.time()
        return [
            (
                *row,
                datetime.combine(row[1] or days[0], midnight)
                + timedelta(hours=delay_hours),
            )
            for *row, delay_hours in rows
        ]

    def job_log(self) -> list[tuple]:
        queries = [
            "SELECT 1",
            "SELECT 1",
            "select 1",
            "SeLeCt",
            " SELECT 1",
            "-- x\nSELECT 1",
            None,
        ]
        queries += [
            "UPDATE t",
            "update t",
            " UPDATE t",
            "COPY INTO a",
            "COPY INTO b",
            "copy into a",
        ]
        tables_read = [
            ["db__dev.t1"],
            ["db__public.t2", "db__dev.t1", None],
            ["unknown"],
            [],
            None,
        ]
        return self.numbered(
            400,
            [f"s{i}" for i in range(25)],
            [f"q{i}" for i in range(300)],
            *(queries, TIMESTAMPS, ["ann", "bob", None], [None], [None]),
            ["SMALL", "small", "LARGE", None],
            ["success"] * 5 + ["failed", None],
            *([10, 25, 400, 0, -1, None], [None], tables_read),
        )

    def snapshot_log(self) -> list[tuple]:
        paths = [[], ["p1"], ["p1", "p1", None], [None]]
        paths += [[f"p{i}", f"p{i // 2}"] for i in range(60)]
        rows = self.numbered(
            150,
            [f"q{i}" for i in range(40)] + ["unknown", None],
            ["db__dev", "db__public", "db__DEV", "dbxxdev", "b__dev"],
            ["t1", "t2", "T1"],
            "create load update truncate replace clone clone clone drop undrop".split(),
            *(paths, ["a INT", None], TIMESTAMPS, [1, 2, 3, 5, 8, 0, -2, 500, None]),
        )
        return [
            (*row, None if offset is None else row[0] - offset) for *row, offset in rows
        ]

    def company_files(self) -> list[tuple]:
        def generate_csv() -> str:
            records = self.draw(8, *[CSV_TEXTS] * 9, *[CSV_LISTS] * 3, CSV_TEXTS)
            lines = (
                ",".join(r[: self.random.choice([12] * 5 + [0, 1, 4, 13])])
                for r in records
            )
            header = self.random.choice(["id,name\n", '\n\n"two\nlines"\n'])
            return header + "\n".join(lines) + self.random.choice(["", "\n"])

        names = [
            "a.csv",
            "b.csv.gz",
            "c d%20.csv.bak",
            "e.CSV",
            "csv/[é].txt",
            "notes.txt",
        ]
        return self.files(
            names * 3, ["", "header only", "\n"] + [generate_csv() for _ in range(15)]
        )

    def filing_files(self) -> list[tuple]:
        layouts = [
            "[{0},\n{1}]",
            " [ {0} , {1}, null, [1], 7 ]\n",
            "{0}",
            "{0}\n\n{1}\n",
        ] * 3
        layouts += [
            "[{0},",
            "[{0},]",
            "[{0}] x",
            "[NaN]",
            "[]",
            "",
            "null",
            "{0}\n \n",
            "prose",
        ]
        names, contents = [], []
        for prefix, values in [
            ("report_index", ENTRY_VALUES),
            ("report_attributes", FACT_VALUES),
        ]:
            for layout in layouts * 2:
                suffix = self.random.choice(
                    [".json.gz", ".json", "_2.jsonl", "/manifest.json"]
                )
                names.append(prefix + suffix)
                contents.append(
                    layout.format(self.document(values), self.document(values))
                )
        return self.files(names, contents)

    def files(self, names: list[str], contents: list[str]) -> list[tuple]:
        arrival_times = [datetime(2025, 4, day) for day in (1, 1, 6, 9)]
        metadata = self.draw(
            len(names), arrival_times, ["gzip", "bzip2", "none", "other"]
        )
        return [
            (f"day {i}/{name}", *attrs, content)
            for i, (name, attrs, content) in enumerate(
                zip(names, metadata, contents, strict=True)
            )
        ]
