"""Fuzz tests comparing the decoders with the standard library on thousands of randomly corrupted test payloads."""

import json
import random
import re
import tracemalloc

import pytest

from crewbrief import schemas
from crewbrief.queries.settings import settings_scan, xml_lookup
from crewbrief.sources import replies, snapshots, work_items
from crewbrief.sources.xml_nodes import parse_document
from tests.builders import (
    NOW,
    TODAY,
    make_df,
    result_body,
    work_body,
    write_input_folder,
)
from tests.comparing import assert_same_rows
from tests.sequential import feeds

XML_TOKEN_PATTERN = r"<jpinstructionsid>.*?</jpnum>|<[^>]*>"
XML_FUZZ_FRAGMENTS = [
    *(
        " ",
        "\r\n",
        "x",
        "🔧",
        "\ufeff",
        "\x00",
        "&",
        "<",
        "]]>",
        "&amp;",
        "&bad;",
        "&#0;",
    ),
    *(
        "<x/>",
        "<n:x/>",
        "<JPI/>",
        "<x><x>1</x></x>",
        '<x a="1">t<y/>u</x>',
        "<x><JPI/></x>",
        "<x><jpnum>n</jpnum></x>",
    ),
    *(
        "<!--c-->",
        "<?pi x?>",
        "<![CDATA[a]]>",
        '<?xml version="1.0"?>',
        "<!DOCTYPE a [\x01]>",
    ),
]
JSON_TOKEN_PATTERN = r'"[\w:-]*"|.'
JSON_FUZZ_FRAGMENTS = [
    *" \n,\":{}[]\\x-01'\x01",
    "null",
    "//",
    "{},",
    '"x":1,',
    '"x":[1,{"y":2}],',
    '"x":{"mrstatusid":5},',
]


def make_corrupted_rows(seed_bodies, token_pattern, fragments, **columns):
    """Generate feed rows with bodies mutated by inserting, deleting or duplicating tokens, or by truncation."""
    rng, rows = random.Random(0), []
    for seq in range(6000):
        tokens = re.findall(token_pattern, rng.choice(seed_bodies))
        for _ in range(rng.randint(1, 3)):
            split_at = rng.randint(0, len(tokens))
            copy_from = rng.randint(0, len(tokens))
            head, tail = tokens[:split_at], tokens[split_at:]
            inserted = [*head, rng.choice(fragments), *tail]
            tokens = rng.choice(
                [inserted] * 6
                + [
                    head + tail[1:],
                    head + tokens[copy_from : copy_from + 3] + tail,
                    head,
                ]
            )
        rows.append(
            feeds.Record(
                columns, seq=seq, fetched_at=NOW, error=None, body="".join(tokens)
            )
        )
    return rows


def test_work_reply_decoder_matches_reference(spark):
    item = {"jpinstructionsid": 1, "jpnum": " a&lt;"}
    bodies = [work_body(*[item] * n) for n in range(3)]
    polls = make_corrupted_rows(
        bodies,
        XML_TOKEN_PATTERN,
        XML_FUZZ_FRAGMENTS,
        pred_id=1,
        podr_id=1,
        work_date=TODAY,
    )
    expected = {
        poll.seq: items
        for poll in polls
        if (items := feeds.parse_work_items(poll)) is not None
    }
    assert 1000 < len(expected) < 5000

    decoded_df = work_items.decode_replies(
        make_df(spark, schemas.WORK_FEED, polls), ["jpnum"]
    )
    assert {
        row.seq for row in decoded_df.where(work_items.is_valid_reply()).collect()
    } == set(expected)
    assert_same_rows(
        work_items.explode_items(decoded_df).select(
            "seq", "pos", "jp_instructions_id", "jpnum"
        ),
        [
            item.pick("seq pos id jpnum")
            for items in expected.values()
            for item in items
        ],
    )


def test_result_decoder_matches_reference(spark):
    polls = make_corrupted_rows(
        [result_body(1, 90, NOW)],
        JSON_TOKEN_PATTERN,
        JSON_FUZZ_FRAGMENTS,
        kind="result",
        sdo_mmember_id=1,
    )
    columns = "status points percentage duration started ended"
    expected = [
        (poll.seq, *result.pick(columns))
        for poll in polls
        if (result := feeds.parse_result(poll))
    ]
    assert len(expected) > 100
    decoded_df = replies.results(make_df(spark, schemas.SERVICE_REPLIES, polls))
    assert_same_rows(decoded_df.select("seq", *columns.split()), expected)


def test_snapshot_page_decoder_matches_reference(spark):
    edge = {"pred_v_id": "1", "pred_n_id": 20}
    bodies = [
        json.dumps({"d": records})
        for records in ([edge, edge], [json.dumps(edge)], json.dumps([edge]))
    ]
    pages = make_corrupted_rows(
        bodies, JSON_TOKEN_PATTERN, JSON_FUZZ_FRAGMENTS, form_id=snapshots.EDGES.form_id
    )
    rows = [row for page in pages for row in feeds.snapshot_rows(page)]
    assert len(rows) > 100

    decoded_df = snapshots.decode_pages(make_df(spark, schemas.MASTER_FEED, pages))
    valid_df = snapshots.select_valid_rows(decoded_df, snapshots.EDGES).select(
        "seq", "pos", *schemas.EDGES.keys
    )
    assert_same_rows(
        valid_df,
        [(row.seq, row.pos, *row.columns.values()) for row in rows if row.columns],
    )
    rejected_df = snapshots.select_rejected_rows(decoded_df).select("seq", "pos")
    assert_same_rows(
        rejected_df, [(row.seq, row.pos) for row in rows if not row.columns]
    )


@pytest.mark.parametrize("case_sensitive", ["false", "true"])
def test_xml_decoder_is_case_sensitive_and_rejects_injection(
    spark, set_conf, case_sensitive
):
    set_conf({"spark.sql.caseSensitive": case_sensitive})
    valid_body = work_body({"jpinstructionsid": 1, "jpnum": "A"})
    items_by_body = {
        work_body(
            {"jpnum": "A", "JPNUM": "B", "Comments": "c", "n:JpInstructionsId": "x"}
        ): [("A", None)],
        work_body(
            {"jpnum": "<![CDATA[<JPNUM>]]>", "comments": "<!-- <![CDATA[ -->c"}
        ): [("<JPNUM>", "c")],
        valid_body.replace("JPI>", "jpi>"): [],
        "<envelope><body><getjpiresponse/></body></envelope>": None,
        valid_body.replace("S:Body", "S:BODY"): None,
        f"{valid_body}</soap-reply>junk": None,
        f"<!DOCTYPE Envelope>{valid_body}": [("A", None)],
        f'<?xml version="1.0"?> <!DOCTYPE e SYSTEM "file:///nowhere" [<!ELEMENT e ANY>]>{valid_body}': [
            ("A", None)
        ],
        '<!DOCTYPE e [<!ENTITY x SYSTEM "file:///nowhere">]>'
        + valid_body.replace(">A<", ">&x;<"): None,
    }
    feed_df = make_df(
        spark, schemas.WORK_FEED, [{"body": body} for body in items_by_body]
    )
    decoded_rows = (
        work_items.decode_replies(feed_df, ["jpnum", "comments"])
        .orderBy("seq")
        .collect()
    )
    assert [
        None if row.problem else [item[1:] for item in row.items]
        for row in decoded_rows
    ] == [*items_by_body.values()]


def test_json_decoder_rejects_trailing_content(spark):
    suffixes = [
        ",null]} junk",
        '],"x":[',
        ']},"x":{"value":[{}',
        '],"value":[{"mrstatusid":1}',
        "]}}",
        ",",
        "",
    ]
    polls = [
        {"kind": "result", "sdo_mmember_id": 1, "body": '{"mrstatusid":1}' + suffix}
        for suffix in suffixes
    ]
    assert_same_rows(
        replies.results(make_df(spark, schemas.SERVICE_REPLIES, polls)).select("seq"),
        [(len(suffixes),)],
    )


def test_parses_deeply_nested_settings_in_linear_memory(spark, tmp_path):
    depth = 20_000
    document = f"<s><work><groups>{'<a>' * depth}{'</a>' * depth}</groups><enabled>true</enabled></work></s>".encode()
    tracemalloc.start()
    parse_document(document, ["work/groups"])
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < 1000 * depth

    input_dir = write_input_folder(
        tmp_path, settings_docs=[{"docform_id": 1, "shablon": document}]
    )
    assert settings_scan(spark, input_dir).first().rejected == 0
    found_df = (
        xml_lookup(spark, input_dir)
        .where("found")
        .select("path", "value", "subtree_size")
    )
    assert_same_rows(
        found_df, [("work/groups", "", depth), ("work/enabled", "true", 0)]
    )
