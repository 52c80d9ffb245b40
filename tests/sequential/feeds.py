"""Load a folder of tables and decode its payloads with the standard library."""

import json
import re
from collections import defaultdict
from datetime import datetime
from functools import cached_property
from xml.etree import ElementTree

import pyarrow.parquet as pq

NOW = datetime(2024, 1, 15, 12)

# Form ID -> (table name, number of leading key columns, mappings as field:column[:integer bit width]).
FORMS = {
    21530903: ("roads", 1, "dor_kod:dor_kod:64 Name:name Sname:sname"),
    21530901: (
        "positions",
        1,
        "Dol_id:dol_id:64 Name:name SName:sname VName:vname Cor_Tip:marker",
    ),
    21530904: (
        "enterprises",
        1,
        "Pred_id:pred_id:64 Dor_Kod:dor_kod:64 Vd_Id:vd_id:32 Name:name SName:sname VName:vname GR_id:gr_id:32 "
        "Cor_Tip:marker",
    ),
    21530905: (
        "crews",
        2,
        "Pred_id:pred_id:64 Podr_Id:podr_id:64 Podr_Nom:podr_num:32 Name:name SName:sname VName:vname Cor_Tip:marker",
    ),
    21530902: (
        "staff",
        2,
        "Pred_id:pred_id:64 Sotr_Id:sotr_id:64 Podr_id:podr_id:64 Dol_Id:dol_id:64 Name:name First_Name:first_name "
        "Last_Name:last_name PERSONID:personid Cor_Tip:marker",
    ),
    21530907: ("edges", 2, "pred_v_id:pred_v_id:64 pred_n_id:pred_n_id:64"),
}
ITEM_TEXT_FIELDS = (
    "targstartdate",
    "jpnum",
    "personid",
    "pred",
    "podr",
    "tpperson",
    "displayname",
)


class Record(dict):
    __getattr__ = dict.__getitem__

    def pick(self, columns):
        return tuple(self[name] for name in columns.split())


def group_by(rows, key):
    """Group rows by ``key``, which is a function, a column name or space-separated column names."""
    groups = defaultdict(list)
    for row in rows:
        groups[
            key(row) if callable(key) else row.pick(key) if " " in key else row[key]
        ].append(row)
    return groups


def first_by_key(rows, key):
    return {value: group[0] for value, group in group_by(rows, key).items()}


def sort_by_fetch_time(rows):
    return sorted(rows, key=lambda row: row.fetched_at)


def hour_of(time):
    return time.replace(minute=0, second=0, microsecond=0)


def parse_integer(value, bits=64):
    if isinstance(value, str) and re.fullmatch(r"\s*[+-]?[0-9]+\s*", value, re.ASCII):
        value = int(value)
    return (
        value
        if type(value) is int and -(2 ** (bits - 1)) <= value < 2 ** (bits - 1)
        else None
    )


def parse_time(text, pattern):
    try:
        time = datetime.strptime(text, pattern)
    except (TypeError, ValueError):
        return None
    return time if time.strftime(pattern) == text else None


def load_json(text, expected_type):
    try:
        value = json.loads(text)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, expected_type) else None


def find_soap_element(reply, name):
    try:
        root = ElementTree.fromstring(reply.body or "")
    except ElementTree.ParseError:
        return None
    is_envelope = root.tag.rpartition("}")[2] == "Envelope"
    return (
        root.find(f"{{*}}Body/{{*}}{name}")
        if is_envelope and reply.error is None
        else None
    )


def snapshot_rows(page):
    """Parse a snapshot page into rows. Each row's ``columns`` holds its typed values, or None if it is invalid."""
    payload = (
        load_json(page.body, dict)
        if page.error is None and page.form_id in FORMS
        else None
    )
    elements = payload[max(payload)] if payload else None
    rows = []
    for pos, element in enumerate(elements if isinstance(elements, list) else []):
        fields = (
            load_json(element, dict) if isinstance(element, str) else element
        ) or {}
        columns = {}
        for field, column, *bits in (
            entry.split(":") for entry in FORMS[page.form_id][2].split()
        ):
            value = fields.get(field) if isinstance(fields, dict) else None
            columns[column] = (
                parse_integer(value, int(bits[0]))
                if bits
                else "" if value is None else str(value)
            )
        is_valid = None not in columns.values()
        rows.append(
            Record(
                seq=page.seq,
                pos=pos,
                fetched_at=page.fetched_at,
                columns=columns if is_valid else None,
            )
        )
    return rows


def parse_work_items(reply):
    """Return the work items in a reply, or None if the reply is invalid."""
    response = find_soap_element(reply, "GetJpiResponse")
    if response is None:
        return None
    items = [
        Record(
            {name: element.findtext(f"{{*}}{name}", "") for name in ITEM_TEXT_FIELDS},
            **{
                name: reply[name]
                for name in ("seq", "fetched_at", "pred_id", "podr_id", "work_date")
            },
            pos=pos,
            id=parse_integer(element.findtext("{*}jpinstructionsid") or "0"),
            comments=element.findtext("{*}comments"),
        )
        for pos, element in enumerate(response.findall("{*}JPI"))
    ]
    return None if any(item.id is None for item in items) else items


def parse_settings_tree(raw):
    try:
        return ElementTree.fromstring((raw or b"").decode())
    except (UnicodeDecodeError, ElementTree.ParseError):
        return None


def parse_person_reply(reply):
    people = load_json(reply.body, list)
    if reply.error is None and people and isinstance(people[0], dict):
        string_fields = {
            name: value for name, value in people[0].items() if isinstance(value, str)
        }
        learning_id = parse_integer(string_fields.get("personid"))
        email = string_fields.get("personemail")
        return (learning_id, email) if learning_id and email else None
    return None


def parse_session_id(reply):
    session_id = (load_json(reply.body, dict) or {}).get("meid")
    return None if isinstance(session_id, str) else parse_integer(session_id)


def parse_result(reply):
    fields = load_json(reply.body, dict) or {}
    if (
        reply.error is not None
        or (status := parse_integer(fields.get("mrstatusid"), 32)) is None
    ):
        return None
    numeric_fields = {
        "points": "mrscore",
        "percentage": "mrscoreinpercent",
        "duration": "mrduration",
    }
    return Record(
        {
            name: parse_integer(fields.get(field), 32) or 0
            for name, field in numeric_fields.items()
        },
        status=status,
        started=parse_time(fields.get("mrstarttime"), "%Y-%m-%dT%H:%M:%S"),
        ended=parse_time(fields.get("mrendtime"), "%Y-%m-%dT%H:%M:%S"),
    )


class Tables:
    """Lazily load a folder's Parquet tables as attributes, each a list of records sorted by its first column."""

    def __init__(self, folder):
        self.folder = folder

    def __getattr__(self, name):
        table = pq.read_table(f"{self.folder}/{name}.parquet")
        rows = [Record(row) for row in table.sort_by(table.column_names[0]).to_pylist()]
        setattr(self, name, rows)
        return rows

    @cached_property
    def pages(self):
        return [Record(page, rows=snapshot_rows(page)) for page in self.master_feed]

    @cached_property
    def polls(self):
        decoded = ((reply, parse_work_items(reply)) for reply in self.work_feed)
        return [
            Record(reply, good=items is not None, listed=items or [])
            for reply, items in decoded
        ]

    @cached_property
    def all_items(self):
        return [item for poll in self.polls for item in poll.listed]

    @cached_property
    def usable(self):
        return [item for item in self.all_items if item.id]

    @cached_property
    def versions(self):
        return sort_by_fetch_time(
            Record(version, tree=parse_settings_tree(version.shablon))
            for version in self.settings_docs
        )

    @cached_property
    def road_of(self):
        return {
            enterprise.pred_id: enterprise.dor_kod for enterprise in self.enterprises
        }

    def replies(self, kind):
        return [reply for reply in self.service_replies if reply.kind == kind]

    def first_accepted(self, kind, key_columns, decode):
        decoded_by_key = {}
        for reply in self.replies(kind):
            if (
                reply.error is None
                and None not in reply.pick(key_columns)
                and (decoded := decode(reply))
            ):
                decoded_by_key.setdefault(reply.pick(key_columns), decoded)
        return decoded_by_key
