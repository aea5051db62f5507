"""Tests for JSON Lines ingestion. The malformed lines used here are synthetic."""

import json

import pytest
from channelmill.operators.documents import document_sizes, explode_section
from channelmill.plans import queries
from channelmill.plans.maintenance import compact_documents
from channelmill.sources.catalog import DOCUMENTS
from channelmill.sources.endpoints import VIDEO_ENDPOINT
from channelmill.sources.exports import as_export_line, parse_export_lines
from channelmill.sources.landed import read_landed_lines
from tests.support import create_df, item, response, collect_sorted_rows


def test_corrupt_lines_are_not_partially_parsed(spark, tmp_path):
    def make_line(**envelope):
        items = [item(VIDEO_ENDPOINT, view_count=10**25)]
        return json.dumps(response("v", items, **envelope), default=str)

    valid_line = make_line()
    corrupt_lines = [
        *(
            valid_line[:-1],
            valid_line + valid_line,
            valid_line + "}",
            f"[{valid_line}]",
            valid_line.replace('"', "'"),
        ),
        *("", "null", "{}", make_line(page_no="first"), make_line(fetched_at=None)),
    ]
    (tmp_path / "lines.jsonl").write_text("\n".join([valid_line, *corrupt_lines]))
    lines = read_landed_lines(spark, str(tmp_path), VIDEO_ENDPOINT)
    expected_corrupt_rows = [(*[None] * 8, text) for text in sorted(corrupt_lines)]
    assert (
        collect_sorted_rows(lines.where("corrupt_line IS NOT NULL"))
        == expected_corrupt_rows
    )
    view_counts = lines.where("corrupt_line IS NULL").select(
        "response.items.statistics.viewCount"
    )
    assert collect_sorted_rows(view_counts) == [([str(10**25)],)]


def test_duplicate_key_keeps_last_value_with_default_config(spark):
    texts = [
        '{"video_details": {"video_id": "a", "video_id": "b"}}',
        '{"video_details": {"video_id": "a"}, "x": 1, "x": 2, "video_details": {"video_id": "b"}}',
    ]
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"
    parsed = parse_export_lines(create_df(spark, line_text=texts))
    assert (
        collect_sorted_rows(parsed.select("is_document", "video_details.video_id"))
        == [(True, ["b"])] * 2
    )


def test_native_export_lines_skip_lenient_parsing_with_same_result(messy, monkeypatch):
    lines = messy.read(DOCUMENTS).select("doc_no", as_export_line().alias("line_text"))
    indented_lines = lines.selectExpr("doc_no", "' ' || line_text AS line_text")
    lenient_rows = collect_sorted_rows(
        parse_export_lines(indented_lines).drop("line_text")
    )
    # This pattern corrupts any line that is preprocessed for lenient parsing.
    monkeypatch.setattr("channelmill.sources.exports.BARE_NUMBER", "(.)(.)")
    assert (
        collect_sorted_rows(parse_export_lines(lines).drop("line_text")) == lenient_rows
    )


def test_non_native_lines_with_native_prefix_are_parsed_leniently(spark):
    prefix = '{"stored_as":{"doc_no":1,"batch_id":1,"source_channel_id":null,"continues_at":null}'
    suffixes = [
        ',"Video_Details":[{"video_id":"old name"}]}',
        ',"video_details":{"video_id":"lone"}}',
        ',"video_details":[{"video_id":1.50},7]}',
        ',"video_details":[]} and more',
        ',"video_details":[{"video_id":"to',
    ]
    lines = create_df(
        spark,
        line_no=range(7),
        line_text=[*(prefix + suffix for suffix in suffixes), "", None],
    )
    parsed = parse_export_lines(lines).where("is_document")
    video_ids = parsed.select("line_no", "video_details.video_id")
    assert collect_sorted_rows(video_ids) == [
        (0, ["old name"]),
        (1, ["lone"]),
        (2, ["1.50", None]),
    ]


def test_document_must_be_single_valid_json_object(spark):
    texts = [
        '{},{"seal":1}',
        '{}],"x":[{}',
        '{"a":"b}',
        '{"a":NaN}',
        "{'a':1}",
        '{"a":[1,]}',
    ]
    texts += ['"{}"', "1"]
    parsed = parse_export_lines(create_df(spark, line_text=texts))
    assert collect_sorted_rows(parsed.where("is_document")) == []


def test_values_keep_raw_text_regardless_of_json_type(spark):
    video = {"video_id": "_a", "video_name": {"k": ["_v"]}, "duration": True}
    video |= {"tags": "[]", "thumbnail": ""}
    parsed = parse_export_lines(
        create_df(spark, line_text=[json.dumps({"Video_Details": video})])
    )
    fields = parsed.selectExpr("inline(video_details)").select(*video)
    assert collect_sorted_rows(fields) == [("_a", '{"k":["_v"]}', "true", None, "")]
