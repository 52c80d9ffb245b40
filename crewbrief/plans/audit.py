"""Log all invalid feed records and the row count of each snapshot."""

from crewbrief import schemas
from crewbrief.operators import log_events
from crewbrief.operators.lookups import union_all
from crewbrief.session import checkpoint
from crewbrief.sources import replies, settings, snapshots, work_items
from crewbrief.sources.store import Store


def audit_feeds(store: Store) -> None:
    """Append the audit events that are not already in the log. Each feed is parsed once."""
    pages = checkpoint(
        snapshots.decode_pages(store.read(schemas.MASTER_FEED)).drop(
            "body", "field_values", "numbers"
        )
    )
    events = [
        log_events.bad_settings_events(
            settings.parse_versions(store.read(schemas.SETTINGS_DOCS), addresses=())
        ),
        log_events.bad_page_events(pages),
        log_events.rejected_row_events(snapshots.select_rejected_rows(pages)),
        log_events.snapshot_received_events(snapshots.count_snapshot_rows(pages)),
        log_events.bad_work_reply_events(
            work_items.decode_replies(store.read(schemas.WORK_FEED))
        ),
        log_events.bad_person_reply_events(
            replies.decode_persons(store.read(schemas.SERVICE_REPLIES))
        ),
    ]
    with store.transaction() as txn:
        txn.insert(schemas.LOG, union_all(events))
