from pathlib import Path

from tidemark.sinks.scratch import shared_folder, stored, stored_alone


def test_only_the_result_is_left(spark):
    """Tables written before and the result stay; those written on the way go."""
    earlier = stored(spark.range(3), "earlier")

    def build():
        return stored(stored(earlier, "first-step").selectExpr("id * 2 as id"), "second-step").where("id > 0")

    before = set(Path(shared_folder(spark).removeprefix("file:"), "tidemark").iterdir())
    result = stored_alone(spark, "doubled", build)
    left = set(Path(shared_folder(spark).removeprefix("file:"), "tidemark").iterdir()) - before
    assert [p.name.rsplit("-", 1)[0] for p in left] == ["doubled"]
    assert sorted(r["id"] for r in result.collect()) == [2, 4] and earlier.count() == 3
