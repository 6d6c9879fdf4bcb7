from tidemark.operators.project import project_records, project_users


def _records(spark, payloads):
    rows = [(i, "Contacts", 1, 1, i, None, p) for i, p in enumerate(payloads)]
    schema = "seq bigint, module string, run_id bigint, page_no int, pos int, landed_at timestamp_ntz, payload string"
    return project_records(spark.createDataFrame(rows, schema))


def test_keys_are_stripped_text_and_blank_or_null_ids_give_none(spark):
    payloads = ['{"id": " 12\\t"}', '{"id": 0}', "{}", '{"id": ""}', '{"id": "  "}', '{"ID": "x"}',
                '{"id": null}', '{"id": "A b"}', '{"id": "a", "id": "b"}']
    got = [r["record_id"] for r in _records(spark, payloads).orderBy("seq").collect()]
    assert got == ["12", "0", None, None, None, None, None, "A b", "b"]


def test_payload_text_is_kept_byte_for_byte(spark):
    text = '{"id": " 12\\t", "Amount": 1250.100000000000000001, "Name": "\\u00e9"}'
    row = _records(spark, [text]).first()
    assert row["payload_json"] == text and row["record_id"] == "12"


def test_owner_is_the_first_non_empty_object_taken_whole(spark):
    b = '"Contact_Owner": {"id": "2", "name": "B"}'
    payloads = [
        '{"Owner": {"id": "1", "name": "A"}, ' + b + "}",
        "{" + b + "}",
        '{"Owner": null, ' + b + "}",
        '{"Owner": {}, ' + b + "}",
        '{"Owner": "text", ' + b + "}",
        '{"Owner": [1], ' + b + "}",
        '{"Owner": {"name": "A"}, ' + b + "}",
        '{"Owner": {"x": null}, ' + b + "}",
        '{"Account_Owner": {"id": "3"}}',
        '{"Deal_Owner": {"id": "4"}}',
        '{"Owner": {"id": 5021500000000000000, "name": "N  "}}',
    ]
    got = [(r["owner_id"], r["owner_name"]) for r in _records(spark, payloads).orderBy("seq").collect()]
    assert got == [("1", "A"), ("2", "B"), ("2", "B"), ("2", "B"), ("2", "B"), ("2", "B"), (None, "A"),
                   (None, None), ("3", None), (None, None), ("5021500000000000000", "N  ")]


def test_mark_time_counts_numbers_but_stored_time_does_not(spark):
    row = _records(spark, ['{"id": "1", "Modified_Time": 20240301}']).first()
    assert row["modified_time_utc"] is None
    assert str(row["mark_time"]) == "2024-03-01 00:00:00"


def test_user_name_falls_back_on_missing_null_or_empty(spark):
    payloads = [
        '{"id": "1", "full_name": "A", "name": "B"}',
        '{"id": "2", "full_name": "", "name": "B"}',
        '{"id": "3", "full_name": null, "name": "B"}',
        '{"id": "4", "name": "B"}',
        '{"id": "5", "full_name": " ", "name": "B"}',
        '{"id": "6", "full_name": ""}',
        '{"id": "7", "full_name": "", "name": ""}',
        '{"id": "8", "email": "X@Y.Z", "status": "Active"}',
    ]
    rows = [(i, 3, 1, i, None, p) for i, p in enumerate(payloads)]
    df = spark.createDataFrame(rows, "seq bigint, run_id bigint, page_no int, pos int, landed_at timestamp_ntz, payload string")
    got = [(r["full_name"], r["email"], r["status"]) for r in project_users(df).orderBy("seq").collect()]
    assert [g[0] for g in got] == ["A", "B", "B", "B", " ", None, "", None]
    assert got[-1][1:] == ("X@Y.Z", "Active")


def test_bad_json_is_flagged(spark):
    got = [r["is_object"] for r in _records(spark, ['{"id": "1"}', "[1]", '{"id": "1"', "null", ' {"a":1}'])
           .orderBy("seq").collect()]
    assert got == [True, False, False, False, True]


def test_text_after_the_object_is_not_one_object(spark):
    texts = ['{"id":"1"} x', '{"id":"1"}{"id":"2"}', '{"id":"1"},{"id":"2"}', '{"id":"1"}] [', '{"id":"1"}}', '{"id":"1"} \n', '{}']
    assert [r["is_object"] for r in _records(spark, texts).collect()] == [False, False, False, False, False, True, True]
