"""Plain-Python reference implementations of the work feed reports."""

from collections import Counter
from datetime import timedelta

from tests.sequential import feeds, settings
from tests.sequential.feeds import (
    first_by_key,
    group_by,
    hour_of,
    load_json,
    sort_by_fetch_time,
    parse_time,
)

HOUR = timedelta(hours=1)
DATE_PATTERNS = {
    "dd.MM.yyyy": "%d.%m.%Y",
    "dd.MM.yyyy HH:mm:ss": "%d.%m.%Y %H:%M:%S",
    "yyyy-MM-dd": "%Y-%m-%d",
    "yyyy-MM-dd HH:mm:ss": "%Y-%m-%d %H:%M:%S",
    "yyyy-MM-dd HH:mm:ss.000": "%Y-%m-%d %H:%M:%S.000",
}


def n_distinct(rows, columns):
    return len({row.pick(columns) for row in rows})


def failed_polls(polls):
    return [poll for poll in polls if not poll.good]


def work_item_decode(tables):
    columns = f"seq pos pred_id podr_id work_date id {' '.join(feeds.ITEM_TEXT_FIELDS)} comments"
    return [item.pick(columns) for item in tables.all_items]


def feed_errors(tables):
    for page in tables.pages:
        if not page.rows:
            reason = (
                "transport"
                if page.error
                else "malformed" if load_json(page.body, dict) is None else "empty"
            )
            yield "master", page.seq, page.fetched_at, reason, page.error
    for poll in failed_polls(tables.polls):
        fault = feeds.find_soap_element(poll, "Fault")
        reason = (
            "transport" if poll.error else "malformed" if fault is None else "fault"
        )
        detail = poll.error if fault is None else fault.findtext("{*}faultstring")
        yield "work", poll.seq, poll.fetched_at, reason, detail


def audit_log(tables):
    events = [(v, 1, "bad_settings", v.seq) for v in tables.versions if v.tree is None]
    events += [
        (page, 2, "bad_page", page.seq) for page in tables.pages if not page.rows
    ]
    events += [
        (r, 2, "rejected_row", f"{r.seq}:{r.pos}")
        for page in tables.pages
        for r in page.rows
        if not r.columns
    ]
    events += [
        (page, 2, "summary", page.form_id)
        for page in first_by_key(tables.pages, "form_id fetched_at").values()
    ]
    events += [(poll, 3, "bad_reply", poll.seq) for poll in failed_polls(tables.polls)]
    events += [
        (r, 4, "bad_person", r.seq)
        for r in tables.replies("person")
        if not feeds.parse_person_reply(r)
    ]
    return [
        (row.fetched_at, 1, code, event, str(ref), True)
        for row, code, event, ref in events
    ]


def first_per_key(tables):
    for items in group_by(tables.usable, "id").values():
        fetch_times = [item.fetched_at for item in items]
        first = items[0].pick("id seq pos pred_id podr_id work_date jpnum personid")
        yield *first, len(items), min(fetch_times), max(fetch_times), n_distinct(
            items, "jpnum personid"
        )


def wire_dates(tables):
    for text, items in group_by(tables.all_items, "targstartdate").items():
        matches = [
            (name, time)
            for name, pattern in DATE_PATTERNS.items()
            if (time := parse_time(text, pattern))
        ]
        for name, time in matches:
            n_mismatched = sum(item.work_date != time.date() for item in items)
            yield text, name, time, f"{time:%d.%m.%Y %H:%M:%S}", f"{time}.000", len(
                items
            ), n_mismatched
        if not matches:
            yield text, "invalid", None, None, None, len(items), 0


def intake_summary(tables):
    roads = settings.roads(settings.current_settings_tree(tables))
    polls_with_group = [
        feeds.Record(poll, group=group_no)
        for poll in tables.polls
        for group_no in {
            group_no
            for group_no, road, _ in roads
            if road == tables.road_of.get(poll.pred_id)
        }
        or {0}
    ]
    for key, polls in group_by(polls_with_group, "group work_date").items():
        ids = [item.id for poll in polls for item in poll.listed]
        yield *key, n_distinct(polls, "pred_id podr_id"), len(polls), len(
            failed_polls(polls)
        ), len(ids), len(set(ids) - {0})


def poll_coverage(tables):
    polls = group_by(tables.polls, "pred_id podr_id work_date")
    days = {poll.work_date for poll in tables.polls}
    for key in (
        (*crew[:2], day) for crew in settings.active_crews(tables) for day in days
    ):
        times = sorted({poll.fetched_at for poll in polls[key] if poll.good})
        gaps = [
            int((later - earlier).total_seconds())
            for earlier, later in zip(times, times[1:], strict=False)
        ]
        yield *key, len(polls[key]), len(set(map(hour_of, times))), max(
            times, default=None
        ), max(gaps, default=None)


def feed_outages(tables):
    hourly_polls = group_by(
        tables.polls,
        lambda poll: (tables.road_of.get(poll.pred_id), hour_of(poll.fetched_at)),
    )
    outage_hours = {
        key
        for key, polls in hourly_polls.items()
        if key[0] is not None and len(failed_polls(polls)) > len(polls) / 2
    }
    for road, start in outage_hours:
        if (road, start - HOUR) not in outage_hours:
            polls, end = [], start
            while (road, end) in outage_hours:
                polls, end = polls + hourly_polls[road, end], end + HOUR
            yield road, start, end, len(polls), len(failed_polls(polls)), n_distinct(
                failed_polls(polls), "pred_id podr_id"
            )


def stream_feed_health(tables):
    hourly_polls = group_by(
        tables.polls,
        lambda poll: (tables.road_of.get(poll.pred_id) or 0, hour_of(poll.fetched_at)),
    )
    for key, polls in hourly_polls.items():
        n_errors = sum(poll.error is not None for poll in polls)
        yield *key, len(polls), n_errors, len(failed_polls(polls)) - n_errors, sum(
            len(poll.listed) for poll in polls
        )


def content_gaps(tables):
    jobs = first_by_key(tables.job_types, "jpnum")
    items_by_code = group_by(first_by_key(tables.usable, "id").values(), "jpnum")
    gaps = {
        code: items
        for code, items in items_by_code.items()
        if not jobs.get(code, {}).get("sdo_content_id")
    }
    size_counts = Counter(map(len, gaps.values()))
    for code, items in gaps.items():
        n_people = len({item.personid for item in items} - {""})
        n_crews = n_distinct(items, "pred_id podr_id")
        rank = 1 + sum(
            n_codes for size, n_codes in size_counts.items() if size > len(items)
        )
        yield code, jobs.get(code, {}).get("jp_id"), len(items), n_people, n_crews, rank


def assignment_drift(tables):
    latest_items = {item.id: item for item in sort_by_fetch_time(tables.usable)}
    polls = group_by(
        (poll for poll in tables.polls if poll.good), "pred_id podr_id work_date"
    )
    people = first_by_key(tables.persons, "personal_id")
    jobs = first_by_key(tables.job_types, "jp_id")
    for row in tables.assignments:
        if item := latest_items.get(row.jp_instructions_id):
            drift_flags = (
                any(
                    poll.fetched_at > item.fetched_at
                    for poll in polls[item.pick("pred_id podr_id work_date")]
                ),
                row.personal_id in people
                and people[row.personal_id].person_id != item.personid,
                row.jp_id in jobs and jobs[row.jp_id].jpnum != item.jpnum,
                row.work_date != item.work_date,
            )
            if any(drift_flags):
                yield item.id, item.fetched_at, *drift_flags
