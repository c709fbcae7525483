import datetime as dt

import duckdb


def topic_rows(base, table):
    """(timestamp, partition, offset, value) of a topic table, timestamps naive UTC."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    rows = con.execute(
        f'SELECT "timestamp", "partition", "offset", value, topic FROM \'{base}/{table}.parquet\''
    ).fetchall()
    return [(r[0].astimezone(dt.timezone.utc).replace(tzinfo=None), r[1], r[2], r[3], r[4]) for r in rows]
