"""Builders for small test tables and payloads. All names, numbers and addresses are synthetic."""

import json
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from crewbrief import schemas

NOW = datetime(2024, 1, 15, 12)
TODAY = date(2024, 1, 15)
YESTERDAY = date(2024, 1, 14)

INPUT_TABLES = (
    schemas.MASTER_FEED,
    schemas.WORK_FEED,
    schemas.SERVICE_REPLIES,
    schemas.SETTINGS_DOCS,
    schemas.ENTERPRISES,
    schemas.CREWS,
    schemas.STAFF,
    schemas.PERSONS,
    schemas.JOB_TYPES,
    schemas.BRIEFING_SESSIONS,
    schemas.ASSIGNMENTS,
    schemas.STATUS_JOURNAL,
)
ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def ago(**duration):
    return NOW - timedelta(**duration)


def make_arrow_table(table, rows):
    """Build an Arrow table from dicts. Omitted columns are null, except ``seq`` and ``fetched_at``, which get defaults."""
    schema = pa.schema(
        {name: ARROW_TYPES[table.types[name]] for name in table.data_columns}
    )
    return pa.Table.from_pylist(
        [{"seq": seq, "fetched_at": NOW, **row} for seq, row in enumerate(rows, 1)],
        schema,
    )


def make_df(spark, table, rows):
    return table.empty(spark).unionByName(
        spark.createDataFrame(
            make_arrow_table(table, rows),
            ", ".join(f"{c} {table.types[c]}" for c in table.data_columns),
        ),
        allowMissingColumns=True,
    )


def add_file(input_dir, table, rows):
    """Write the rows to a new Parquet file in the table's directory."""
    table_dir = Path(input_dir) / f"{table.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_name = f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    # Spark ignores files with a leading underscore, so a running stream never reads a partially written file.
    pq.write_table(make_arrow_table(table, rows), table_dir / f"_{file_name}")
    (table_dir / f"_{file_name}").rename(table_dir / file_name)


def write_input_folder(input_dir, **rows_by_table):
    """Write all input tables and return the directory path. Unspecified tables are empty."""
    for table in INPUT_TABLES:
        add_file(input_dir, table, rows_by_table.get(table.name, []))
    return str(input_dir)


def page_body(*records):
    return json.dumps(
        {"d": [json.dumps(record, ensure_ascii=False) for record in records]},
        ensure_ascii=False,
    )


def staff_record(sotr_id, name="Иванов", **fields):
    name_fields = {"Name": name, "First_Name": "Иван", "Last_Name": "Иванович"}
    return {
        "Pred_id": "1",
        "Sotr_Id": str(sotr_id),
        "Podr_id": "1",
        "Dol_Id": "1",
        **name_fields,
        **fields,
    }


def soap_envelope(content):
    namespaces = (
        'xmlns:S="http://schemas.xmlsoap.org/soap/envelope/" xmlns:n="urn:example:work"'
    )
    return f"<S:Envelope {namespaces}><S:Body>{content}</S:Body></S:Envelope>"


def elements(**text_by_tag):
    return "".join(
        f"<{tag}>{text}</{tag}>"
        for tag, text in text_by_tag.items()
        if text is not None
    )


def work_body(*items):
    items_xml = "".join(elements(JPI=elements(**item)) for item in items)
    return soap_envelope(f"<n:GetJpiResponse>{items_xml}</n:GetJpiResponse>")


RECEIPT_BODY = soap_envelope("<n:SetJpiResponse><code>0</code></n:SetJpiResponse>")


def result_body(status, percentage=100, started=None, ended=None):
    timestamps = {
        "mrstarttime": started and started.isoformat(),
        "mrendtime": ended and ended.isoformat(),
    }
    return json.dumps(
        {
            "mrstatusid": str(status),
            "mrscore": 9,
            "mrscoreinpercent": percentage,
            "mrduration": 60,
            **timestamps,
        }
    )


def settings_xml(master="true", work="true", learning="true", roads=(1,)):
    group = elements(
        enabled="true", time_zone=3, dor="".join(elements(kod=road) for road in roads)
    )
    sections = elements(
        master=elements(enabled=master),
        work=elements(enabled=work, groups=elements(group=group)),
        learning=elements(enabled=learning, measure_group=7),
    )
    return elements(settings=sections).encode()
