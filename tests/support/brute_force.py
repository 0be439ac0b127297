"""The loads as plain loops over dictionaries, to check the distributed ones against."""

from collections import defaultdict
from datetime import datetime, time, timedelta
from operator import itemgetter

from tidemart.functions.times import END_OF_TIME
from tidemart.model.feeds import (
    DELETE,
    DETAIL_FEED,
    DIMENSIONS,
    FACT_TABLE,
    FEEDS,
    HEADER_FEED,
    INSERT,
    TARGET_TABLES,
    UPDATE,
)

log_order_key = itemgetter("start_lsn", "seqval", "cdc_op", "ingest_date")


def midnight_after(day):
    return datetime.combine(day, time.min) + timedelta(days=1)


def group_valid_changes(changes, feed, *operations):
    """The valid changes with the given operations, by key, each key's in log order."""
    by_key = defaultdict(list)
    for row in sorted(changes, key=log_order_key):
        is_filled = all(row[column] is not None for column in feed.required)
        if row["cdc_op"] in operations and (is_filled or row["cdc_op"] == DELETE):
            by_key[row[feed.key]].append(row)
    return by_key


def merge_day_by_day(stored, changes, dimension):
    for day in sorted({row["ingest_date"] for row in changes}):
        delivered = [row for row in changes if row["ingest_date"] == day]
        stored = merge(stored, delivered, dimension, midnight_after(day))
    return stored


def merge(stored, changes, dimension, now):
    history = defaultdict(list)
    for row in stored:
        history[row[dimension.key]].append(dict(row))
    for key, of_key in group_valid_changes(
        changes, dimension.feed, DELETE, INSERT, UPDATE
    ).items():
        _merge_key(history[key], of_key, dimension.tracked, now)
    return [row for versions in history.values() for row in versions]


def _merge_key(versions, changes, tracked, now):
    def compared(row):
        stand_ins = {"color": "", "product_subcategory_id": -1, "territory_id": -1}
        return [stand_ins[name] if row[name] is None else row[name] for name in tracked]

    last = changes[-1]
    open_rows = [row for row in versions if row["is_current"]]
    if open_rows:
        current = max(open_rows, key=itemgetter("valid_from", "load_lsn"))
        takes_effect = last["cdc_op"] == DELETE or compared(last) != compared(current)
    else:
        takes_effect = not versions and any(row["cdc_op"] == INSERT for row in changes)
    if not takes_effect:
        return
    for row in open_rows:
        row.update(valid_to=now, is_current=False)
    if last["cdc_op"] != DELETE:
        validity = {"valid_from": now, "valid_to": END_OF_TIME, "is_current": True}
        versions.append(
            last | validity | {"load_lsn": last["start_lsn"], "load_ts": now}
        )


def load_facts_day_by_day(stored, details, headers):
    """The final lines, each with `is_new` and `is_touched`."""
    lines = [row | {"is_new": False, "is_touched": False} for row in stored]
    for day in sorted({row["ingest_date"] for row in details + headers}):
        so_far = [row for row in details if row["ingest_date"] <= day]
        offered = [
            row
            for row in so_far
            if row["cdc_op"] == INSERT or row["ingest_date"] == day
        ]
        known = [row for row in headers if row["ingest_date"] <= day]
        lines = load(lines, offered, known, midnight_after(day))
    return lines


def load(stored, details, headers, midnight):
    lines = {row[DETAIL_FEED.key]: dict(row) for row in stored}
    amounts = itemgetter("order_qty", "unit_price", "unit_price_discount")
    stamp = {"load_ts": midnight, "is_touched": True}
    orders = group_valid_changes(headers, HEADER_FEED, 2, 4)
    for line_id, (*_, insert) in group_valid_changes(
        details, DETAIL_FEED, INSERT
    ).items():
        if line_id not in lines and insert["sales_order_id"] in orders:
            marks = {"load_lsn": insert["start_lsn"], "is_new": True}
            lines[line_id] = (
                orders[insert["sales_order_id"]][-1] | insert | stamp | marks
            )
    for line_id, (*_, update) in group_valid_changes(
        details, DETAIL_FEED, UPDATE
    ).items():
        line = lines.get(line_id)
        is_recent = line and (midnight.date() - line["order_date"]).days <= 7
        if is_recent and amounts(line) != amounts(update):
            for name in (
                "order_qty",
                "unit_price",
                "unit_price_discount",
                "line_total",
            ):
                line[name] = update[name]
            line.update(stamp, load_lsn=update["start_lsn"])
    return list(lines.values())


def load_silver(silver, changes, midnight):
    """The three tables by name, after a batch of changes by feed."""
    lines = load(
        silver[FACT_TABLE], changes[DETAIL_FEED], changes[HEADER_FEED], midnight
    )
    merged = {
        d.table: merge(silver[d.table], changes[d.feed], d, midnight)
        for d in DIMENSIONS
    }
    return merged | {FACT_TABLE: lines}


def drop_superseded_changes(changes, feed, silver):
    if feed == HEADER_FEED:
        return changes
    in_order = sorted(silver[TARGET_TABLES[feed]], key=itemgetter("load_lsn"))
    reached = {row[feed.key]: row["load_lsn"] for row in in_order}
    return [
        row for row in changes if row["start_lsn"] >= reached.get(row[feed.key], b"")
    ]


def replay(tables, midnight):
    """Silver after loading the feeds, and a day later again together with the completed rejects."""
    silver = load_silver(tables, {feed: tables[feed.name] for feed in FEEDS}, midnight)
    again = {}
    for feed in FEEDS:
        identity = itemgetter(feed.key, "start_lsn", "seqval", "cdc_op")
        supplied = defaultdict(dict)
        for fix in sorted(tables["quarantine_fix"], key=itemgetter("fix_id")):
            if fix["feed"] == feed.name:
                supplied[identity(fix)] |= {
                    n: fix[n] for n in feed.required if fix[n] is not None
                }
        upserts = [
            row for row in tables[feed.name] if row["cdc_op"] in (INSERT, UPDATE)
        ]
        rejected = [
            row for row in upserts if any(row[name] is None for name in feed.required)
        ]
        # Of rows that tie in log order the one listed last counts, so adopted ones come first.
        filled = [
            row
            | {
                n: value
                for n, value in supplied[identity(row)].items()
                if row[n] is None
            }
            for row in tables.get(feed.name.replace("_cdc", "_quarantine"), [])
            + rejected
        ]
        again[feed] = drop_superseded_changes(filled, feed, silver) + tables[feed.name]
    return load_silver(silver, again, midnight + timedelta(days=1))


def to_output_rows(rows, columns):
    """Tuples of `columns` in the form that the queries return."""

    def cell(row, name):
        if name in ("valid_from", "valid_to") and row[name]:
            return row[name].isoformat(" ", "microseconds")
        return row[name].hex().upper() if isinstance(row[name], bytes) else row[name]

    return [tuple(cell(row, name) for name in columns) for row in rows]
