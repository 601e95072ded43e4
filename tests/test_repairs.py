"""Tests for dead-letter repair, snapshot storage and revision detection across exports."""

import base64
import json

from tests.examples import valid_message
from tests.support import assert_same_rows, at, make_df, make_message
from waylake.plans import jobs, repairs
from waylake.quality import devices, exports
from waylake.records.verdicts import with_rejection_reason
from waylake.sources.tables import read_table


def test_repairs_only_unambiguous_errors(spark):
    # Synthetic messages, deliberately corrupted for this test.
    valid_fields = {
        "deviceId": "d",
        "timestamp": "2024-10-28 00:00:00",
        "direction": 'a "DEVICEID": b',
    }
    miscased_fields = {
        "ID": "c",
        "deviceID": "d",
        "Timestamp": valid_fields["timestamp"],
    }
    batch_payload = [
        valid_fields | {"id": "e"},
        {"id": "timeless"},
        miscased_fields | {"ID": "f"},
        7,
        None,
    ]
    rows = [
        make_message(1, "gps_data", id="a", **valid_fields),
        make_message(2, "gps_data", id="b", **valid_fields) | {"msg_key": "other"},
        make_message(
            3, "gps_data", direction=valid_fields["direction"], **miscased_fields
        ),
        make_message(4, "gps_data") | {"msg_value": json.dumps(batch_payload).encode()},
        make_message(5, "gps_data", id="g", speed="fast", **valid_fields),
        make_message(
            6,
            "gps_data",
            **valid_fields | {"id": "h", "deviceId": None, "deviceID": "x"},
        ),
        make_message(7, "gps_data") | {"msg_value": b'[{"id": "cut off'},
        make_message(8, "gps_data") | {"msg_value": None},
    ]
    repaired_rows = repairs.repair_messages(
        make_df(spark, "topic_messages", rows)
    ).collect()
    assert_same_rows(
        [
            (row.message_id, row.part_no, row.fault, row.msg_key)
            for row in repaired_rows
        ],
        [
            (2, 0, "bad_key", "b"),
            (3, 0, "missing_field", "c"),
            (4, 0, "not_object", "e"),
            (4, 2, "not_object", "f"),
        ],
    )
    payloads = {row.msg_key: json.loads(row.msg_value) for row in repaired_rows}
    assert all(payloads[key] == valid_fields | {"id": key} for key in "bce")


def test_repaired_messages_were_rejected_and_now_pass_validation(spark, any_dir):
    repaired_df = jobs.dead_letter_repair(spark, any_dir)
    validated_df = with_rejection_reason(read_table(spark, any_dir, "topic_messages"))
    assert not repaired_df.isEmpty()
    assert (
        repaired_df.select("message_id", "fault")
        .subtract(validated_df["message_id", "reason"])
        .isEmpty()
    )
    revalidated_df = with_rejection_reason(
        repaired_df.select("topic", "msg_key", "msg_value")
    )
    assert {row.reason for row in revalidated_df.collect()} == {None}


def test_stored_pictures_are_deduplicated_and_match_source_snapshots(
    spark, any_dir, tmp_path
):
    for _ in range(2):
        sightings_df = jobs.snapshot_store(spark, any_dir, str(tmp_path))
    stored_rows = spark.read.parquet(f"{tmp_path}/pictures").collect()
    pictures = {row.picture_id: row.picture for row in stored_rows}
    snapshots = dict(
        read_table(spark, any_dir, "traffic_events")["event_id", "snapshot"].collect()
    )

    rows_with_picture = sightings_df.dropna(subset="picture_id").collect()
    assert (
        len(stored_rows)
        == len(pictures)
        == len({row.picture_id for row in rows_with_picture})
    )
    for row in rows_with_picture:
        assert pictures[row.picture_id] == base64.b64decode(snapshots[row.event_id])


def test_find_revisions_reports_only_changes_in_later_files(spark):
    def make_version(history_id, file_id, device_id, **overrides):
        span = {
            "span_begin": "2024-10-28T00:00:00Z",
            "span_end": "2024-10-28T01:00:00Z",
        }
        ids = {"history_id": history_id, "file_id": file_id, "device_id": device_id}
        return (
            ids
            | span
            | {"activity": "Walking", "path_coordinates": "1,2,0"}
            | overrides
        )

    rows = [
        make_version(1, 1, "corrected"),
        make_version(2, 1, "same file"),
        make_version(3, 1, "same file", activity="Driving"),
        make_version(4, 1, "unchanged"),
        make_version(5, 2, "unchanged"),
        make_version(6, 2, "corrected", activity=None, path_coordinates="1,2,0 3,4,0"),
    ]
    revisions_df = exports.find_revisions(make_df(spark, "location_history", rows))
    assert_same_rows(
        revisions_df, [("corrected", at(0), 1, 6, False, True, False, False, True)]
    )


def test_repair_normalises_case_of_top_level_feed_fields_only(spark):
    extra_fields = {
        "nested": {"SPEED": 1, "list": [{"Speed": "}"}]},
        "Make": "not a GPS field",
    }
    invalid_message = valid_message(1, **extra_fields, Speed=5) | {"msg_key": None}
    (repaired_row,) = repairs.repair_messages(
        make_df(spark, "topic_messages", [invalid_message])
    ).collect()
    assert json.loads(repaired_row.msg_value) == json.loads(
        valid_message(1, **extra_fields, speed=5)["msg_value"]
    )


def test_factory_default_id_is_flagged_as_shared_at_any_scale(
    spark, sample_dir, large_dir
):
    for data_dir in (sample_dir, large_dir):
        shared_ids_df = devices.detect_shared_ids(
            read_table(spark, data_dir, "vehicle_events")
        ).filter("is_shared")
        assert [row.device_id for row in shared_ids_df.collect()] == ["Vehicle-0000000"]
