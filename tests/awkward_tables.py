"""Generate random tables dominated by edge cases. All data is synthetic and deliberately corrupted.

Values are drawn from very small pools to produce duplicate keys, tied timestamps and time gaps that
fall exactly on the rules' thresholds.
"""

import csv
import io
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from nightledger.schemas import (
    ACCOUNTS,
    CARDS,
    CASE_REVIEWS,
    CLIENTS,
    DECLINED,
    DROP_LINES,
    DROP_ROWS,
    FACTS,
    SUCCESS,
    TERMINALS,
    WITHDRAWAL,
)
from tests.building import OPEN_END_TIME, parse_timestamp

# The last two sort in opposite orders by code point and by UTF-16 code unit.
EDGE_CASE_STRINGS = [
    "Омск",
    "омск",
    "Омск ",
    "",
    "a|b,c",
    'say "x"',
    "tab\tline\n\\n\\",
    "\\N",
    "～",
    "\U0001f600",
]
EXPIRY_DATES = [
    date(1900, 1, 1),
    *(date(2020, 5, day) for day in (1, 2, 3)),
    date(2020, 6, 1),
    date(2020, 6, 2),
    date.max,
]
# The second timestamp falls in a daylight saving gap in the test session's time zone.
LOAD_TIMES = [
    datetime(2018, 1, 1),
    parse_timestamp("03-08 02:30"),
    parse_timestamp("04-30 00:00"),
    parse_timestamp("05-01 23:00"),
    parse_timestamp("05-02 00:00:00.5"),
]
TIME_GAPS = [
    timedelta(seconds=s)
    for s in (0, 0, 0.000001, 1, 5, 20, 60, 300, 400, 600, 1200, 3600, 86_400)
]
AMOUNTS = ["0", "-5.10", "7.77", "50", "9999999999999999.99", "1234567890123456.78"]
FILE_NAMES = [
    *(f"transactions_{day:02}052020.xlsx" for day in (2, 3, 3, 3, 4, 4, 6, 6)),
    "re-sent [1] {a}* 50%+ 030520209_04052020.xlsx",
    "выгрузка_04052020.xlsx",
    "transactions_05052020.XLSX",
    "transactions_03052020.xlsx.tmp",
    "transactions_31042020_03052020.xlsx",
    "transactions_01010000.xlsx",
    "transactions.xlsx",
]


def generate_edge_case_tables(seed):
    rng = random.Random(seed)
    tables = {}
    for dimension in (TERMINALS, CARDS, ACCOUNTS, CLIENTS):
        tables[dimension.history], tables[dimension.staging] = (
            _generate_history_and_staging(rng, dimension)
        )
    tables[FACTS] = _add_duplicates(
        rng, [row for _ in range(260) for row in _generate_transaction_sequence(rng)]
    )
    tables[DROP_ROWS] = _add_duplicates(
        rng, [_generate_landing_row(rng, tables) for _ in range(150)]
    )
    tables[DROP_LINES] = [
        (f"0{3 + index % 2}052020.csv", index // 2 + 1, _generate_csv_line(rng, row))
        for index, row in enumerate(tables[DROP_ROWS])
    ]
    tables[CASE_REVIEWS] = [
        (
            index,
            _random_skewed_key(rng, "t", 700),
            rng.choice(LOAD_TIMES),
            rng.choice([True, False, False, False, False, None]),
        )
        for index in range(40)
    ]
    return tables


def _random_skewed_key(rng, prefix, cardinality):
    """Return a random key. Key 1 is a hot key drawn about a third of the time; key 0 is the empty string."""
    key_index = 1 if rng.random() < 1 / 3 else rng.randrange(cardinality)
    return f"{prefix}{key_index}" if key_index else ""


def _add_duplicates(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 12)
    rng.shuffle(rows)
    return rows


def _random_attributes(rng, dimension):
    if dimension is TERMINALS:
        return (
            rng.choice(["POS", "ATM"]),
            rng.choice(EDGE_CASE_STRINGS),
            rng.choice(EDGE_CASE_STRINGS[4:8]),
        )
    if dimension is CARDS:
        return (_random_skewed_key(rng, "k", 44),)
    if dimension is ACCOUNTS:
        return rng.choice(EXPIRY_DATES), _random_skewed_key(rng, "k", 44)
    passport_and_phone = [
        rng.choice(["", f"n{rng.randrange(400)}", f"n{rng.randrange(400)}"])
        for _ in range(2)
    ]
    names = rng.choice(EDGE_CASE_STRINGS), "First", rng.choice(["", "Middle"])
    return (
        *names,
        date(1500, 1, 1),
        passport_and_phone[0],
        rng.choice(EXPIRY_DATES),
        passport_and_phone[1],
    )


def _generate_history_and_staging(rng, dimension):
    history, staging = [], []
    for key in ["", *(f"k{index}" for index in range(1, 42))]:
        versions = [(key, *_random_attributes(rng, dimension)) for _ in range(3)]
        versions.append((*versions[0][:-1], versions[1][-1]))
        for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 2])):
            history.append(
                (
                    *rng.choice(versions),
                    rng.choice(LOAD_TIMES),
                    rng.choice([OPEN_END_TIME] * 5 + [datetime.max]),
                )
            )
        for _ in range(rng.choice([0, 0, 1, 3])):
            history.append((*rng.choice(versions), *rng.choices(LOAD_TIMES, k=2)))
        for _ in range(rng.choice([0, 1, 1, 2, 5])):
            staging.append(
                (
                    *rng.choice(versions),
                    rng.choice(
                        [
                            *LOAD_TIMES,
                            parse_timestamp("05-03 02:00"),
                            parse_timestamp("05-03 02:30"),
                        ]
                    ),
                )
            )
    # Give one key more versions than the as-of join collects into a single array.
    for _ in range(80):
        start = parse_timestamp("05-01 00:00") + timedelta(
            minutes=20 * rng.randrange(200)
        )
        history.append(
            (
                "k1",
                *_random_attributes(rng, dimension),
                start,
                start + rng.choice(TIME_GAPS[2:]),
            )
        )
    return _add_duplicates(rng, history), _add_duplicates(rng, staging)


def _generate_transaction_sequence(rng):
    """Yield a few transactions for one card, typically declines with decreasing amounts followed by a success."""
    card = _random_skewed_key(rng, "k", 46)
    default_terminal = _random_skewed_key(rng, "k", 44)
    timestamp = parse_timestamp(
        rng.choice(
            ["04-25 12:00", "05-01 22:40", "05-01 23:40", "05-02 09:00", "05-02 23:40"]
        )
    )
    timestamp += timedelta(
        minutes=rng.choice([0, 10, 20, 10 * rng.randrange(60), 10 * rng.randrange(60)])
    )
    if rng.random() < 0.02:
        timestamp = datetime(1969, 12, 31, 23, 50)
    for remaining in reversed(range(rng.randint(1, 8))):
        use_edge_case_amount = rng.random() < 0.1
        amt = (
            Decimal(rng.choice(AMOUNTS))
            if use_edge_case_amount
            else Decimal(50 + 10 * remaining)
        )
        result = (
            rng.choice([SUCCESS, DECLINED + " ", ""])
            if rng.random() < 0.05
            else DECLINED if remaining else SUCCESS
        )
        terminal = (
            default_terminal if rng.random() < 0.7 else _random_skewed_key(rng, "k", 44)
        )
        yield _random_skewed_key(rng, "t", 600), timestamp, card, rng.choice(
            ["Оплата", WITHDRAWAL, ""]
        ), amt, result, terminal
        timestamp += rng.choice(TIME_GAPS if rng.random() < 0.4 else TIME_GAPS[2:9])


def _generate_landing_row(rng, tables):
    terminal, card, account, client = (
        rng.choice(tables[dimension.staging])
        for dimension in (TERMINALS, CARDS, ACCOUNTS, CLIENTS)
    )
    file_name = rng.choice(FILE_NAMES)
    day = int(file_name[13:15]) if file_name[13:15] in ("02", "03", "04", "06") else 3
    timestamp = datetime(2020, 5, day + rng.choice([0, 0, 0, 0, 1, -1])) + rng.choice(
        TIME_GAPS
    )
    row = [
        _random_skewed_key(rng, "t", 1200),
        timestamp,
        card[0],
        *account[:2],
        *client[:-1],
        "Оплата",
    ]
    row += [Decimal(rng.choice(AMOUNTS)), SUCCESS, *terminal[:-1]]
    null_probability = rng.choice([0, 0, 0, 0, 0, 0.1, 0.1, 1])
    return (
        *(None if rng.random() < null_probability else value for value in row),
        file_name,
    )


def _generate_csv_line(rng, row):
    fields = ["" if value is None else str(value) for value in row[:-1]]
    if rng.random() < 0.3:
        edge_case_values = [
            "2020-02-30",
            "0000-01-01",
            "2020-5-1",
            "2020-03-08 02:30:00",
            "2020-05-01 24:00:00",
            "1.234",
        ]
        fields[rng.choice([1, 4, 9, 11, 14])] = rng.choice(
            [*edge_case_values, "1,5", "1.", "-0", " 1", "1\n", "١", "1e3"]
        )
    buffer = io.StringIO()
    csv.writer(
        buffer,
        quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
        lineterminator="",
    ).writerow(fields)
    line = buffer.getvalue()
    split_index = rng.randrange(len(line))
    return rng.choice(
        [line] * 9
        + [
            "",
            line[:split_index],
            line + ",",
            line[:split_index] + '"' + line[split_index:],
        ]
    )
