from landing_builder import LandingBuilder

from tidemark.functions.fields import _fields
from tidemark.jobs import versions


def test_equal_values_have_equal_texts():
    same = lambda a, b: _fields('{"v":%s}' % a) == _fields('{"v":%s}' % b)
    for a, b in [("1", "1.0"), ("100", "1e2"), ("-0.0", "0"), ('"é"', '"\\u00e9"'), ('{"a":1,"b":[2.50]}', '{ "b": [25e-1], "a": 1 }'), ("1e400", "10E399")]:
        assert same(a, b), (a, b)
    for a, b in [("1", '"1"'), ("null", '"null"'), ("null", "false"), ("[1,2]", "[2,1]"), ("0.1", "0.10000000000000000000000000000000000000001"), ("{}", "[]"), ("1", "true")]:
        assert not same(a, b), (a, b)
    assert _fields('{"v":1,"v":"\\ud800"}') == {"v": "text:�"}


def test_lists_each_changed_field(spark):
    """Made-up versions of one contact and one deal; the second contact has one version only."""
    b = LandingBuilder()
    texts = [
        '{"id":"1","Name":"Ann","Score":1,"Tags":["a","b"],"Note":null,"Fax":"5"}',
        '{"id": "1", "Fax": "5", "Note": null, "Tags": ["a", "b"], "Score": 1.0, "Name": "\\u0041nn"}',
        '{"id":"1","Name":"Ann","Score":"1","Tags":["b","a"],"Phone":null}',
    ]
    for job, text in enumerate(texts, start=1):
        lines = [text, '{"id":"2"}'] if job == 1 else ['{"id":"1","Name":"overwritten in its own batch"}', text]
        b.run(10 * job, job, "Contacts", hours=24 * job).page(10 * job, "Contacts", 1, records=lines, copies=2)
        deal = '{"id":"1","Amount":%s}' % ("1e3" if job < 3 else "1000.5")
        b.run(10 * job + 1, job, "Deals", hours=24 * job + 1).page(10 * job + 1, "Deals", 1, records=[deal])
        b.run(10 * job + 2, job, "users", hours=24 * job + 2).page(10 * job + 2, "users", 1, records=[])
    found = {tuple(r) for r in versions.field_changes(spark, b.land(spark)).collect()}
    assert found == {
        ("Contacts", "1", 30, "Score", "changed", "1", "1"),
        ("Contacts", "1", 30, "Tags", "changed", '["a","b"]', '["b","a"]'),
        ("Contacts", "1", 30, "Note", "removed", None, None),
        ("Contacts", "1", 30, "Fax", "removed", "5", None),
        ("Contacts", "1", 30, "Phone", "added", None, None),
        ("Deals", "1", 31, "Amount", "changed", "1000", "1000.5"),
    }
