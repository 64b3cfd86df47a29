"""A small synthetic market dataset full of edge cases.

Values are drawn from small sets, so ties, duplicates, overlaps and nulls are common. The data is skewed: one ticker,
one of its bar times, one symbol, one fact key and one run each account for a large share of their table.
"""

from __future__ import annotations

import json
import math
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from random import Random

from barloom.operators.payloads import RECORD_KEYS
from barloom.operators.periods import PERIOD_CODES
from barloom.sources.schemas import PRICES

SYMBOLS = ["HOT", "HOT", "HOT", "HOT", "AA", "BB", "CC", "DD", "FLAT", "X.Y"]
LABELS = [
    "Fuels",
    "Fuels",
    "Fuels",
    "Fuels",
    "Fuels ",
    "Médecine",
    "",
    "Unknown",
    "unknown",
    None,
]
DAYS = [date(1969, 12, 31), date(2023, 11, 30), date(2024, 2, 29)] + [
    date(2024, 9, 20) + timedelta(days=offset) for offset in range(72)
]


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    random = Random(seed)
    pick = random.choice

    def random_timestamp() -> datetime:
        day = pick(DAYS)
        return datetime(
            day.year, day.month, day.day, pick([0, 1, 23]), tzinfo=timezone.utc
        )

    def random_symbol_variant(symbol: str) -> str:
        return pick([symbol] * 6 + [symbol.lower(), f" {symbol}\r\n"])

    def make_quote(symbol: str) -> dict:
        opening, close = (
            (5.0, 5.0)
            if symbol == "FLAT"
            else (random.randint(900, 1100) / 97 for _ in range(2))
        )
        close = pick([close] * 8 + [opening])
        prices = dict(
            zip(PRICES, [opening, max(opening, close), min(opening, close), close])
        )
        anomalies = [
            {pick(PRICES): pick([None, math.nan, math.inf, 0.0, -1.0, 50.0])},
            {"volume": pick([None, -1])},
            {"high_price": 2e8},
            dict.fromkeys(PRICES, 0.00003),
        ]
        return {
            **prices,
            "volume": pick([0, 100, 2500, 3_000_000_000]),
            **pick([{}] * 30 + anomalies),
        }

    def make_company_fields() -> dict:
        return {
            "sector": pick(LABELS),
            "industry": pick(LABELS),
            "market_cap": pick(
                [None, 0, -5, 1_999_999_999, 2_000_000_000, 10_000_000_000]
            ),
            "average_volume": pick([None, 0, -3, 700]),
            "trailing_pe": pick(
                [None, 0.0, -40.0, 12.345678, 31.0, math.nan, math.inf]
            ),
            "forward_pe": pick([None, 0.0, 9.5, -math.inf]),
            "dividend_rate": pick([None, 0.4, math.nan]),
            "currency": pick([None, "", " \t", "USD"]),
        }

    def make_raw_bar(symbol: str) -> dict:
        bar_date = pick(DAYS).isoformat() + pick(
            ["", "", "", "T00:00:00", "T09:29:59Z", "T09:30:00", "T17:00:00Z"]
        )
        if symbol == "HOT":
            bar_date = pick([bar_date, "2024-11-03T04:30:00Z"])
        return {
            "ticker": pick([random_symbol_variant(symbol)] * 30 + [None, "", "RARE"]),
            "bar_date": pick(
                [bar_date] * 60
                + [None, "2024-02-30", "2024-1-5", "2024-01-05T24:00:00"]
            ),
            "dividend": pick([0.0] * 8 + [0.25, None, math.nan]),
            **make_quote(symbol),
            **make_company_fields(),
        }

    def make_json_records(symbol: str) -> list:
        def to_json_value(value: object) -> object:
            return (
                str(value)
                if isinstance(value, float) and not math.isfinite(value)
                else value
            )

        return [
            {
                key: pick([to_json_value(fields[name])] * 60 + [str(fields[name]), [1]])
                for name, key in RECORD_KEYS.items()
            }
            for fields in (make_raw_bar(symbol) for _ in range(pick([0, 5, 9, 12, 45])))
        ]

    def make_json_body(payload: dict) -> str | None:
        text = json.dumps(payload, indent=pick([None, 1]))
        return pick([text] * 12 + [None, text[:-1], "[]", "{}"])

    def make_extract_response() -> dict:
        data = {
            random_symbol_variant(s): pick(
                [make_json_records(s)] * 3 + [{"error": "none"}]
            )
            for s in random.sample(SYMBOLS, 3)
        }
        return {
            "batch_id": pick(["one", "one", "two", "unknown", "", None, 7]),
            "data": pick([data] * 6 + [{}, []]),
        }

    def make_transform_post() -> dict:
        return {
            "raw_data": pick(
                [make_json_records("AA") + make_json_records(pick(SYMBOLS))] * 8
                + [None, [3]]
            )
        }

    def make_ticker_list() -> str | None:
        tickers = [
            pick([random_symbol_variant(pick(SYMBOLS))] * 6 + [" ", "NONE"])
            for _ in range(pick([1, 3, 9]))
        ]
        return pick([",".join(tickers)] * 10 + [None, ""])

    def make_fact_row(fact_id: int) -> tuple:
        random_keys = (
            random.randint(1, 32),
            int(f"{pick(DAYS):%Y%m%d}"),
            pick([1, 1, 2, 3, 9]),
        )
        keys = pick([(1, 20241103, 1), random_keys, random_keys])
        prices = [
            Decimal(pick([0, 50000, *random.sample(range(90000, 110000), 8)])) / 10000
            for _ in PRICES
        ]
        return (fact_id, *keys, *prices, pick([0, 100, 2500]), random_timestamp())

    def make_ticker_version(key: int) -> dict:
        validity = {
            "effective_date": pick(DAYS[::6]),
            "end_date": pick([None, pick(DAYS[::6])]),
        }
        scd_fields = {
            "is_current": pick([True, False]),
            "version_no": pick([1, 2, 3]),
            "created_at": random_timestamp(),
        }
        return {
            "ticker_key": key,
            "ticker_symbol": pick([*SYMBOLS, "aa"]),
            **make_company_fields(),
            **validity,
            **scd_fields,
        }

    def make_history_row(quote_id: int, symbol: str) -> dict:
        trade_date = pick([pick(DAYS), DAYS[-9]]) if symbol == "HOT" else pick(DAYS)
        dividend = pick([None, 0.0, 0.0, 0.3, -1.0, math.nan])
        return {
            "quote_id": quote_id,
            "symbol": symbol,
            "trade_date": trade_date,
            "dividends": dividend,
            **make_quote(symbol),
        }

    def make_profile(snapshot_id: int) -> dict:
        attributes = pick(
            [
                {},
                {},
                {"company_name": pick(["", "Made-up Ltd"]), **make_company_fields()},
            ]
        )
        return {
            "snapshot_id": snapshot_id,
            "symbol": pick([*SYMBOLS, "NEW"]),
            "fetched_at": random_timestamp(),
            **attributes,
        }

    def make_scheduler_call(call_id: int) -> tuple:
        run_id = pick([1, random.randint(2, 25)])
        step = pick(["load", "refresh", "Load"])
        return (
            call_id,
            run_id,
            step,
            random_timestamp(),
            5,
            pick([200, 201, 500, None]),
            pick([None, None, "", "timed out"]),
        )

    def make_traded_bar(bar_id: int, symbol: str) -> dict:
        dividend = pick([None, 0.0, 0.3, math.nan])
        return {
            "bar_id": bar_id,
            "symbol": symbol,
            "bar_time": random_timestamp(),
            "dividend": dividend,
            **make_quote(symbol),
        }

    def make_corporate_action(action_id: int) -> tuple:
        ex_date = pick([None, date(2030, 1, 1), *DAYS[::12]])
        ratio = pick([2.0, 3.0, 0.1, 1.0, 0.0, -2.0, None, math.nan, math.inf])
        return action_id, pick(SYMBOLS), random_timestamp(), ex_date, ratio

    def with_duplicates(rows: list) -> list:
        return random.sample(
            rows + rows[:1] * 9 + rows[::7], len(rows) + 9 + len(rows[::7])
        )

    periods = [*PERIOD_CODES, "1MO", None]
    return {
        "raw_bars": [
            {
                "record_id": n,
                "batch_id": pick(["a", "b", "", None]),
                "received_at": random_timestamp(),
                **make_raw_bar(pick(SYMBOLS)),
            }
            for n in range(2000)
        ],
        "vendor_history": with_duplicates(
            [make_history_row(n, pick([*SYMBOLS, " aa"])) for n in range(600)]
        ),
        "vendor_profiles": with_duplicates([make_profile(n) for n in range(200)]),
        "load_requests": with_duplicates(
            [
                (
                    n,
                    random_timestamp(),
                    make_ticker_list(),
                    pick(periods),
                    pick(["mine", "", None]),
                )
                for n in range(40)
            ]
        ),
        "extract_responses": [
            (n, random_timestamp(), make_json_body(make_extract_response()))
            for n in range(25)
        ],
        "transform_posts": [
            (n, random_timestamp(), make_json_body(make_transform_post()))
            for n in range(25)
        ],
        "fact_stock_prices": [make_fact_row(n) for n in range(900)],
        "dim_ticker": [make_ticker_version(key) for key in range(1, 31)],
        "dim_date": [(int(f"{day:%Y%m%d}"), day) for day in DAYS if day.day % 9],
        "dim_time": [(1, 16, 0, "1mo"), (2, 16, 0, "1mo"), (3, 9, 30, "1d")],
        "scheduler_calls": with_duplicates(
            [make_scheduler_call(n) for n in range(120)]
        ),
        "traded_bars": with_duplicates(
            [make_traded_bar(n, pick(SYMBOLS)) for n in range(600)]
        ),
        "corporate_actions": with_duplicates(
            [make_corporate_action(n) for n in range(80)]
        ),
    }
