"""Small hand-made sales inputs for the tests (made up for the tests)."""

from datetime import date

from tallyhouse.schemas import RAW_SCHEMA

# Eight landing lines, six orders: a later duplicate (101), an exact
# duplicate (102), a leap day (104) and a quoted comma with same-day
# shipping (105).
GOLDEN_LINES = [
    "Europe,France,Tea,Online,H,1/5/2024,101,1/8/2024,10,4.50,3.00",
    "Europe,France,Tea,Offline,L,2/1/2024,101,2/3/2024,99,4.50,3.00",
    "Europe,Spain,Rice,Offline,M,1/5/2024,102,1/15/2024,20,2.25,1.00",
    "Asia,Japan,Tea,Offline,H,1/6/2024,103,1/10/2024,4,4.50,3.00",
    "Asia,Japan,Lamps,Online,C,2/28/2024,104,3/1/2024,3,40.00,30.00",
    'Asia,"Korea, South",Rice,Online,L,3/10/2024,105,3/10/2024,8,2.25,1.00',
    "Europe,Spain,Rice,Offline,M,1/5/2024,102,1/15/2024,20,2.25,1.00",
    "Europe,France,Lamps,Offline,C,3/10/2024,106,3/17/2024,1,40.00,30.00",
]


def row(region, country, item, channel, priority, od, oid, sd, units, price, cost):
    return (region, country, item, channel, priority, od, oid, sd, units, price, cost)


GOLDEN_ROWS = [
    row("Europe", "France", "Tea", "Online", "H", date(2024, 1, 5), 101, date(2024, 1, 8), 10, 4.5, 3.0),
    row("Europe", "France", "Tea", "Offline", "L", date(2024, 2, 1), 101, date(2024, 2, 3), 99, 4.5, 3.0),
    row("Europe", "Spain", "Rice", "Offline", "M", date(2024, 1, 5), 102, date(2024, 1, 15), 20, 2.25, 1.0),
    row("Asia", "Japan", "Tea", "Offline", "H", date(2024, 1, 6), 103, date(2024, 1, 10), 4, 4.5, 3.0),
    row("Asia", "Japan", "Lamps", "Online", "C", date(2024, 2, 28), 104, date(2024, 3, 1), 3, 40.0, 30.0),
    row("Asia", "Korea, South", "Rice", "Online", "L", date(2024, 3, 10), 105, date(2024, 3, 10), 8, 2.25, 1.0),
    row("Europe", "Spain", "Rice", "Offline", "M", date(2024, 1, 5), 102, date(2024, 1, 15), 20, 2.25, 1.0),
    row("Europe", "France", "Lamps", "Offline", "C", date(2024, 3, 10), 106, date(2024, 3, 17), 1, 40.0, 30.0),
]


def raw_frame(spark, rows=None):
    return spark.createDataFrame(rows if rows is not None else GOLDEN_ROWS, RAW_SCHEMA)


def lines_frame(spark, lines, source_file="landing/test.csv"):
    return spark.createDataFrame(
        [(source_file, i + 1, text) for i, text in enumerate(lines)], "source_file string, line_no long, line string"
    )


def rounded(rows, places=6):
    return [tuple(round(v, places) if isinstance(v, float) else v for v in r) for r in rows]
