"""Small raw tables covering edge cases. All data, including the corrupted text, is synthetic.

Values are sampled from short lists, so ties, sums that cancel out, duplicates and nulls are common.
"""

import json
import random
from datetime import date, datetime

from quaytally.settings import AGENTS
from tests.support import (
    make_market_lines,
    make_lineup_row,
    make_lot,
    make_page,
    make_rain_response,
)

PORTS = ["ALFA", "ALFA", "ALFA ", " alfa", "São Brás", "SÃO BRÁS", "ALL", "", " ", None]
PRODUCTS = [
    "MOP",
    "MOP",
    "mop ",
    "UREA",
    "Map",
    "SAM",
    "TOTAL",
    "0",
    'A, "B"\nC',
    "",
    None,
]
QUANTITIES = [
    *(
        "100",
        "100",
        "-100",
        "50.25",
        "0.1",
        "0.2",
        "-0.3",
        "0",
        " 7 ",
        "1e3",
        "+.5",
        "5.",
        "-2E-1",
    ),
    *("1.000,50", "1,5", "NaN", "Infinity", "7 MT", "1d", "\t3", "0x10", "", None),
]
CONTENTS = ["0.48", "0.2", "0", " 0.6", "0,2", "-", None]
BAD_DATES = [
    "2026-02-30",
    "2026-5-1",
    "2026-05-01 24:00:00",
    "2026-05-01T00:00:00",
    "s/d",
    "",
    None,
]
POSITIONS = [
    *(
        "2026-06-11",
        "2026-06-11",
        " 2026-06-11 10:00:00",
        "2026-06-04",
        "2026-05-28",
        "2026-04-16",
    ),
    *("2026-04-16", "2026-01-08", "2025-06-26", "06/11/2026", "2026-06-11x", None),
]
ETB_DATES = [
    *(
        "2026-05-01",
        "2026-05-04 00:00:00",
        "05/08/2026",
        "13/05/2026",
        " 5/31/2026 ",
        "2025-05-20",
    ),
    *(
        "2026-03-15",
        "4/1/2026",
        "2026-06-30",
        "2026-07-01",
        "2025-12-31",
        "1/1/2026",
        "2025-06-02",
    ),
    *("2/30/2026", "13/13/2026", "0/5/2026", "TBC", None),
]
STAGES = ["EXPECTED", "waiting ", "BERTHED", " Sailed", "", None]
INVALID_PAYLOADS = [
    "[]",
    "{}",
    '[{"a": 1}, 2]',
    "[null]",
    '[{"a": "1"}, {"a',
    "[{}] x",
    "<p>",
    None,
]
CELLS = [
    "1.000,50",
    " 7 ",
    "12,5%",
    "MOP",
    "urea",
    "total",
    "a\u00a0\n b",
    "\u2003",
    "",
    None,
]
HEADERS = [
    "PRODUTO",
    "NAVIOS",
    "TONELADAS",
    "TONELADAS",
    "DIAS\nATRACADO",
    "PARTICIPAÇÃO",
    None,
]


def make_edge_case_rows(seed=7):
    """Generate rows for every raw table, keyed by table name."""
    rng = random.Random(seed)
    return {
        "official_imports": _duplicate_and_shuffle(rng, _make_lots(rng)),
        **{
            agent.table: _duplicate_and_shuffle(rng, _make_lineup_rows(rng))
            for agent in AGENTS
        },
        "freight_quotes": _duplicate_and_shuffle(rng, _make_quotes(rng)),
        "fx_responses": _make_fx_responses(rng),
        "market_lines": _make_market_lines(),
        "rain_responses": _make_rain_responses(rng),
        "crop_estimates": _duplicate_and_shuffle(rng, _make_crop_estimates(rng)),
        "report_rows": _duplicate_and_shuffle(rng, _make_report_rows(rng)),
        "port_pages": [
            make_page(1, "notices", None),
            make_page(2, "pilotage", "<p>Fora do ar"),
        ],
    }


def _duplicate_and_shuffle(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 5)
    return rng.sample(rows, len(rows))


def _random_timestamp(rng):
    return datetime(
        2026, rng.choice([4, 6, 7]), rng.choice([11, 14, 15]), rng.choice([0, 23])
    )


def _make_lots(rng):
    dates = [
        f"{year}-{month:02d}-01"
        for year in (2023, 2024, 2025)
        for month in (1, 2, 5, 10, 12)
    ]
    dates += [
        "2026-03-31 23:59:59",
        "2026-04-30",
        " 2026-05-01 ",
        "2026-05-31",
    ] * 3 + BAD_DATES
    return [
        make_lot(
            *map(rng.choice, (PRODUCTS, QUANTITIES, dates, PORTS)),
            **{nutrient: rng.choice(CONTENTS) for nutrient in ("n", "p2o5", "k2o")},
            importer_id=rng.choice([1, 1, 2, None, rng.randrange(500)]),
            received_at=_random_timestamp(rng),
        )
        for _ in range(900)
    ]


def _make_lineup_rows(rng):
    return [
        make_lineup_row(
            *map(rng.choice, (PRODUCTS, QUANTITIES, ETB_DATES, POSITIONS, PORTS)),
            eta=rng.choice(ETB_DATES),
            stage=rng.choice(STAGES),
            vessel_id=rng.choice([1, 2, 3, None]),
            call_id=rng.choice([None, rng.randrange(150), rng.randrange(150) * 5000]),
            remarks=rng.choice(["", None, ' "a", \\b\\\r\nc ']),
            received_at=_random_timestamp(rng),
        )
        for _ in range(900)
    ]


def _make_quotes(rng):
    times = [
        "2019-12-31 23:00:00-05:00",
        "2024-01-31 21:00:00-05:00",
        " 2023-10-01 00:30:00 ",
    ]
    times += [
        "2025-05-01 00:00:00+09:00",
        "2024-02-30 10:00:00",
        "2024-03-01",
        "NaT",
        None,
    ]
    close_prices = [10.0, 12.5, 20.0, float("nan"), float("inf"), None]
    return [
        {"quote_time": time, "close_price": rng.choice(close_prices)}
        for time in times * 4
    ]


def _make_fx_responses(rng):
    dates = [
        "31/01/2024",
        "01/02/2024",
        "02/02/2024",
        "15/05/2025",
        "30/02/2024",
        "1/2/2024",
        None,
    ]
    rates = ["4.5", "5.25", " 6 ", "5,1", "", None]
    payloads = [
        json.dumps(
            [{"data": rng.choice(dates), "valor": rng.choice(rates)} for _ in range(5)]
        )
        for _ in range(20)
    ]
    payloads += [json.dumps([{"data": "01/10/2024", "valor": "0"}]), *INVALID_PAYLOADS]
    return [
        {
            "response_id": response_id,
            "fetched_at": _random_timestamp(rng),
            "http_status": 200 if response_id % 7 else rng.choice([503, None]),
            "payload": payload,
        }
        for response_id, payload in enumerate(payloads)
    ]


def _make_market_lines():
    enso = [
        "SEAS YR TOTAL ANOM",
        " DJF 2023 26.1 -0.7",
        "AMJ\t2024\t27\t0.4 ",
        "DJF 2023 26 9",
        "",
    ]
    enso += [
        "SON 2024 27 n/a",
        "son 2025 27 1",
        "NDJ 25 27 1",
        "OND 2025 27",
        "JFM 2022 27 1.5",
    ]
    prices = [
        "Bulletin",
        "2024M01,1,1,1,1",
        "",
        "",
        ',"Crude, blend", Urea ,TSP,"DAP",Urea',
        ",$,$",
    ]
    prices += [
        "2024M01,80,300,...,500,1",
        "2024M01,80,320,410,,1",
        "2024M02,80,...,...,...,1",
    ]
    prices += [
        "2024M10,80,350",
        '2025M05,"8,0",360,420,"520",1,9',
        "2024M13,1,1,1,1,1",
        "** note",
    ]
    return make_market_lines("enso.txt", *enso) + make_market_lines(
        "prices.csv", *prices
    )


def _make_rain_responses(rng):
    dates = ["2026-01-30", "2026-01-31", " 2026-02-01 ", "2026-02-31", None]
    hours = [f"{hour:02d}00" for hour in range(25)] + ["0130", "100", None]
    amounts = ["0", "0", "0.2", "1.4", "-1", "1,4", "NaN", None]
    responses = [
        make_rain_response(
            response_id,
            [
                map(rng.choice, (dates, hours, amounts))
                for _ in range(rng.choice([1, 25]))
            ],
            station=rng.choice("STU"),
            fetched_day=rng.randint(1, 3),
            start=rng.choice([date(2026, 1, 1), date(2025, 12, 1), date(2026, 1, 2)]),
            port=rng.choice(PORTS),
        )
        for response_id in range(50)
    ]
    for response, payload in zip(responses, INVALID_PAYLOADS):
        response.update(payload=payload, fetched_at=datetime(2026, 6, 9))
    return responses + [
        make_rain_response(
            99, [("2026-01-30", "0000", "5")], station="V", http_status=500
        )
    ]


def _make_crop_estimates(rng):
    return [
        {
            "region_id": region,
            "region_name": rng.choice(["Vale", None]),
            "crop": crop,
            "season_year": year,
            "survey_no": survey_no,
            "planted_area": rng.choice([0.0, 100.0, 150.0, float("inf"), None]),
        }
        for region in (1, 2)
        for crop in ("SOJA", "soja")
        for year in (2020, 2021, 2023, 2024)
        for survey_no in rng.sample(range(1, 6), rng.randint(0, 3))
    ]


def _make_report_rows(rng):
    file_names = [
        "por produto.PDF",
        "PRODUTO.pdf",
        "Operadores e Produto.pdf",
        "importador.pdf",
    ]
    rows = []
    for doc_id, file_name in enumerate(
        [*file_names * 6, "produto.pdf.tmp", "lu_1.pdf"]
    ):
        header = rng.sample(HEADERS, rng.randint(0, 6))
        metadata = {
            "doc_id": doc_id,
            "file_name": file_name,
            "url": f"https://port.example/{doc_id}",
            "port": rng.choice(PORTS),
            "report_month": rng.choice([date(2026, 5, 1), date(2026, 2, 1), None]),
        }
        for page_no in rng.sample([0, 1, 2, 70, 5000], 3):
            for row_no in range(rng.randint(1, 5)):
                cells = rng.choices(CELLS, k=rng.randint(0, 7)) if row_no else header
                rows.append(
                    metadata | {"page_no": page_no, "row_no": row_no, "cells": cells}
                )
    return rows
