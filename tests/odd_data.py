"""Generate small edge-case test tables. All data is synthetic, and much of it is deliberately corrupted.

Values are drawn from low-cardinality sets to maximize key collisions across lots, files and runs.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

from settlemill import layouts
from settlemill.sources.schemas import TABLE_SCHEMAS
from tests.support import Line, make_incidence_line, line, write_tables

FILE_NAMES = (
    "A.csv",
    "A.v2.csv",
    "B año 1+1.CSV",
    "C%20[x].csv",
    "D=1.csv",
    "E.Csv",
    "F",
    *(f"G{number}.csv" for number in range(9)),
)
EMPLOYERS = (
    "A0000001101",
    "A0000001101",
    "B0000002102",
    "Ñ0000003103",
    "C00004",
    "D000_005?05",
    "",
)
DAYS = (20240116, 20240116, 20240229, 20241231, 15821010, 10101)
NOISE_CHARS = '  000119+-.eE?$_\\|,"}@^\t\r\n\x00\x7f ٣１ñ\U0001f600'
TEXTS = (None, "", " ", "0 0", "a", "a", "a ", "A", "b", "c")
TEXTS += ("ñ", "\uffff", "\U0001f600", '"', '""', 'x|"y\\', "p\r\nq\r", "\t")
PERIODS = (
    None,
    "202313",
    "202301\n",
    "189912",
    "202211",
    "202212",
    "202301",
    "202302",
    "202304",
    "202309",
    "202312",
)
NUMBERS = (None, "", "0", "0.00", " 1", " 1", "2 ", "002", "3", "1,234.5", "-0.00")
NUMBERS += ("1.234", "1e2", "+1", "1^2", '"1"', "1\n")
START_TIME = datetime(2024, 3, 10)


def write(data_dir: Path, seed: int) -> str:
    """Write all tables and return the data directory."""
    rng = random.Random(seed)
    tables = {
        "feed_lines": _generate_feed_lines(rng),
        "control_figures": _generate_control_figures(rng),
        "landing_files": _generate_landing_files(rng),
        "staged_lines": _generate_staged_lines(rng),
        **{
            name: _generate_history(rng, name)
            for name in ("employer_history", "worker_history", "payment_history")
        },
        "load_log": _generate_load_log(rng),
        "step_results": _generate_step_results(rng),
        "error_codes": [("0", ""), ("2.2", "Not written"), ("x", "Other")],
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return write_tables(data_dir, **tables)


def _record(rng: random.Random, record_type: str, **overrides) -> Line:
    values = {}
    for field in layouts.LAYOUTS[record_type].values():
        if field.kind in (layouts.DATE, layouts.START_DATE):
            values[field.name] = rng.choice(
                (*DAYS, 20240117, 20240216, 20240416, 20230229, 0)
            )
        elif field.kind is layouts.FREE_TEXT:
            values[field.name] = rng.choice(
                ("a$b", "yyyy?mmdd", "x    _????y", "é,", "a", "")
            )[: field.length]
        elif field.kind is layouts.BASE62_MONEY:
            values[field.name] = rng.choice(("000", "zzz", "1aZ", " 12"))
        else:
            values[field.name] = rng.choice(
                (0, 0, 0, 0, 1, 1, "2", 10**field.length - 1, "?" * field.length)
            )
    overlapping = ("employer_key", "modality", "check_digit")
    return line(
        record_type,
        **{name: value for name, value in values.items() if name not in overlapping}
        | overrides,
    )


def _generate_settlement(rng: random.Random) -> list[Line]:
    employer = rng.choice(EMPLOYERS)
    folio = rng.choice((7, 7, "7", 8, "", "x"))
    key_fields = {
        "employer": employer,
        "period": rng.choice((202301, 202312, 202401, 202400)),
    }

    def generate_slot() -> dict:
        return {
            "nss": rng.choice((1, 1, 2, "a", "a,", "?", "")),
            "movement_type": rng.choice((2, 11, 12, 12, 12, "", "??")),
            "movement_date": rng.choice(
                (
                    20231230,
                    20240101,
                    20240103,
                    20240106,
                    20240120,
                    0,
                    "yyyymmdd",
                    20240230,
                )
            ),
            "leave_folio": rng.choice(("", "L1")),
            "days": rng.choice((0, 1, 2, 2, 9, "1$", "")),
            "salary": rng.choice((1, "")),
        }

    lines = [_record(rng, "02", **key_fields, folio=folio)]
    for _ in range(rng.randrange(9)):
        lines.append(
            _record(rng, "03", **key_fields, nss=rng.choice((1, 2, "a", "a,", "")))
        )
    lines += [
        make_incidence_line(
            employer, *(generate_slot() for _ in range(rng.randrange(8)))
        )
        for _ in range(rng.randrange(3))
    ]
    lines += [
        _record(rng, record_type, **key_fields, folio=folio)
        for record_type in ("05", "06")
    ]
    for _ in range(rng.choice((0, 1, 1, 1, 2, 3))):
        payer = {
            "employer": rng.choice((employer,) * 5 + EMPLOYERS),
            "folio": rng.choice((folio, folio, 7, 0)),
        }
        lines.append(_record(rng, rng.choice(("07", "07", "08")), **payer))
    return lines


def _generate_feed_file(rng: random.Random) -> list[Line]:
    lines = []
    for _ in range(rng.choice((1, 1, 2, 4))):
        lines.append(
            _record(
                rng, "00", record_date=rng.choice(DAYS), record_seq=rng.choice((1, ""))
            )
        )
        for _ in range(rng.randrange(4)):
            lines.append(
                _record(rng, "01", origin_entity=rng.choice((802, 802, 802, "8", "")))
            )
            for _ in range(rng.randrange(4)):
                lines += _generate_settlement(rng)
            lines += [_record(rng, record_type) for record_type in ("09", "09", "10")]
        lines.append(_record(rng, "11"))
    return lines


def _maybe_corrupt_line(rng: random.Random, feed_line: Line) -> list[Line]:
    record_type, record = feed_line
    noisy_record = "".join(
        rng.choice(NOISE_CHARS) if rng.random() < 0.04 else char for char in record
    )
    variants = (
        [],
        [feed_line, feed_line],
        [(record_type, None)],
        [(record_type, record[: rng.choice((0, 8, 33, 160))])],
        [(record_type, record * 2)],
        [(rng.choice((None, "", "2", " 02", "12", "0^2")), record)],
        *[[(record_type, noisy_record)]] * 8,
    )
    return rng.choice(variants) if rng.random() < 0.25 else [feed_line]


def _generate_feed_lines(rng: random.Random) -> list[tuple]:
    rows = []
    for name in FILE_NAMES:
        if ".v2" not in name:
            lines = _generate_feed_file(rng)
        line_number = rng.choice((0, 0, -20, 2**40))
        for feed_line in (
            variant
            for original in lines
            for variant in _maybe_corrupt_line(rng, original)
        ):
            line_number += rng.choice((1,) * 12 + (2, 40))
            rows.append((name, line_number, *feed_line))
    return rows


def _build_control_file_names() -> list[str]:
    stems = sorted({name.split(".")[0] for name in FILE_NAMES[:-2]})
    return [
        f"FECH{stem}{suffix}"
        for stem in stems
        for suffix in (".TXT", ".txt", ".Txt", ".v2.TXT")
    ]


def _generate_control_figures(rng: random.Random) -> list[tuple]:
    types = (
        None,
        " TOTAL",
        "035399",
        "0353 1",
        *(f" 0353{record_type} " for record_type in layouts.RECORD_TYPES),
    )
    rows = []
    for name in _build_control_file_names():
        for _ in range(rng.randrange(14)):
            amounts = [" 0.00"] * 4 if rng.random() < 0.6 else rng.choices(NUMBERS, k=4)
            rows.append(
                (
                    name,
                    rng.choice(types),
                    rng.choice(NUMBERS),
                    *amounts,
                    rng.choice(TEXTS),
                )
            )
    return rows + rows[:20] + [("FECHA.TXT", *[None] * 7)]


def _generate_landing_files(rng: random.Random) -> list[tuple]:
    def generate_arrival_time() -> datetime:
        return START_TIME + timedelta(
            hours=rng.randrange(0, 60, 4) + 2.5, microseconds=rng.choice((0, 0, 0, 1))
        )

    control_files = [
        (name, rng.choice(("control",) * 5 + ("feed",)), generate_arrival_time())
        for name in _build_control_file_names()
    ]
    return [
        (name, "feed", generate_arrival_time())
        for name in FILE_NAMES
        if name != "G0.csv"
    ] + control_files


def _generate_staged_lines(rng: random.Random) -> list[tuple]:
    values = (
        "",
        " ",
        '""',
        '"a',
        "\\",
        "None",
        " 007 ",
        "+5",
        "1.5e3",
        "1.",
        "NaN",
        "9999999999",
    )
    values += ("ñ", "#", "\x00", "\t")
    rows = []
    for name in FILE_NAMES[:9]:
        for line_number in rng.sample(range(-3, 60), rng.choice((1, 15, 25))):
            fields = "|".join(rng.choices(values, k=rng.choice((1, 3, 10, 10, 10, 12))))
            rows.append(
                (
                    name,
                    line_number,
                    rng.choice((fields,) * 8 + (None, "", "  ", "a|b\r", "a\nb")),
                )
            )
    return rows


def _generate_history(rng: random.Random, table_name: str) -> list[dict]:
    choices = {
        "string": TEXTS,
        "bigint": (None, 0, 3, 31, -1),
        "date": (
            None,
            date(2023, 2, 17),
            date(2023, 2, 18),
            date(2023, 11, 15),
            date(2023, 12, 15),
            date(1, 1, 1),
        ),
        "decimal(18,2)": (
            None,
            *map(Decimal, ("0", "0.01", "245.5", "-3", "9999999999.99")),
        ),
        "decimal(18,6)": (None, *map(Decimal, ("0", "0.000001", "7.5"))),
        "period": PERIODS,
        "employer": (None, "", "a", "a ", "A", *EMPLOYERS),
        "nss": (None, "", "a", "00000000001", "00000000002", *map(str, range(12))),
        **dict.fromkeys(
            ("tax_id", "phone", "person_id"),
            (None,) * 400 + TEXTS + tuple(map(str, range(20))),
        ),
        "file_name": (*FILE_NAMES[:6], "007", "old/1.csv"),
        "transfer_date": (date(2023, 5, 1), date(2024, 1, 16)),
        "processed_at": (
            START_TIME,
            START_TIME + timedelta(hours=2.5),
            START_TIME + timedelta(hours=2.5),
        ),
    }
    rows = [
        {
            name: rng.choice(choices.get(name) or choices[dtype])
            for name, dtype in TABLE_SCHEMAS[table_name].items()
        }
        for _ in range(80 if table_name == "payment_history" else 400)
    ]
    return rows + rows[:30]


def _generate_load_log(rng: random.Random) -> list[dict]:
    return [
        {
            "fec_archivo": rng.choice((None, date(2024, 1, 16), date(2024, 2, 29))),
            "fec_carga_dm": START_TIME + timedelta(hours=rng.randrange(5)),
            "cve_tabladm": rng.choice((20, 20, 20, 21, None)),
            "nom_archivo": rng.choice(
                (None, "g1", *(name.split(".")[0] for name in FILE_NAMES[2:]))
            ),
            "cve_estatuscarga": rng.choice((1, 1, 1, 0, None)),
        }
        for _ in range(70)
    ]


def _generate_step_results(rng: random.Random) -> list[tuple]:
    errors = (None, "", "free", "('a', '[2.2]')", "('b', '[2.2]')", "('', '[0]')")
    errors += ("[x(y", "(é(z[9[", "([", "('" + "ñ" * 200 + "[x]")
    tables = (None, "lt", "lt.", "l.t", "lt_a.b", "lt_a.b", "te_a.b.c", "LT_a.b")
    steps = []
    for _ in range(200):
        started_at = START_TIME + timedelta(
            minutes=30 * rng.randrange(60), microseconds=rng.choice((0, 0, 1))
        )
        step_fields = (
            rng.choice((None, "A.csv", "F")),
            rng.choice(tables),
            rng.choice((None, "load")),
            None,
        )
        steps.append(
            (
                *step_fields,
                START_TIME,
                started_at,
                None,
                rng.choice((None, 1)),
                rng.choice(errors),
            )
        )
    return [(i - 5, *step) for i, step in enumerate(steps + steps[:20])]
