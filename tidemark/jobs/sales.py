"""Jobs on the people and deals in the synced tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.text import strip
from tidemark.jobs.common import replay
from tidemark.operators.components import linked_by_values
from tidemark.operators.project import number_field, object_field, text_field
from tidemark.schemas import CONTACTS, DEALS, USERS
from tidemark.sinks.scratch import stored


def duplicate_contact_groups(spark: SparkSession, path: str) -> DataFrame:
    """Stored contacts linked by a shared email address or phone number, directly or through others.

    Emails compare without surrounding white space and case, phones by their digits. A missing,
    blank or digitless value links nothing, and contacts without a link are left out.
    """
    r = replay(spark, path, parse_once=True, extra={"_email": text_field("Email"), "_phone": text_field("Phone")})
    contacts = stored(r.final_rows(CONTACTS.module).select("record_id", "owner_id", "_email", "_phone"), "contacts")
    email, digits = F.lower(strip(F.col("_email"))), F.regexp_replace("_phone", "[^0-9]", "")
    held = F.array(F.struct(F.lit("email").alias("kind"), email.alias("text")), F.struct(F.lit("phone").alias("kind"), digits.alias("text")))
    values = contacts.select(F.col("record_id").alias("node"), F.explode(held).alias("value")).where("value.text != ''")
    members = stored(linked_by_values(values), "members")
    groups = members.groupBy("root").agg(F.count("*").alias("group_size"))
    named = members.join(groups, "root").join(contacts.withColumnRenamed("record_id", "node"), "node")
    return named.select(F.col("node").alias("record_id"), F.col("root").alias("group_id"), "group_size", "owner_id")


def _amount() -> Column:
    return number_field("Amount", "decimal(38,6)")


def _day(text: Column) -> Column:
    """The date that a text yyyy-MM-dd names; NULL for any other text."""
    return F.when(text.rlike(r"^\d{4}-\d\d-\d\d$"), text.try_cast("date"))


def deal_forecast(spark: SparkSession, path: str) -> DataFrame:
    """Amounts and expected revenue of the stored deals per owner, closing month and stage.

    Sums are exact decimals. Expected revenue is the amount times the probability, in percent, of
    the deals that have both.
    """
    fields = {"_amount": _amount(), "_percent": number_field("Probability", "decimal(38,6)"), "_closing": text_field("Closing_Date"), "stage": text_field("Stage")}
    r = replay(spark, path, parse_once=True, extra=fields)
    percent = F.when(F.col("_percent") % 1 == 0, F.col("_percent").try_cast("decimal(6,0)"))
    # A product of six decimals for each deal; the sum moves to eight decimals by dividing through 100.
    product = F.col("_amount").try_cast("decimal(31,6)") * percent
    groups = r.final_rows(DEALS.module).groupBy("owner_id", F.trunc(_day(F.col("_closing")), "month").alias("closing_month"), "stage").agg(
        F.count("*").alias("deals"), F.sum("_amount").alias("amount"), F.sum(product).alias("_product")
    )
    users = r.batch_rows(USERS.module).select(F.col("record_id").alias("owner_id"), F.col("full_name").alias("owner_name"), "email")
    expected = (F.col("_product").cast("decimal(35,6)") * F.lit("0.01").cast("decimal(2,2)")).cast("decimal(38,8)")
    return groups.join(users, "owner_id", "left").select(
        "owner_id", "closing_month", "stage", "owner_name", "email", "deals", F.col("amount").cast("decimal(38,6)").alias("amount"), expected.alias("expected")
    )


def deal_stage_flow(spark: SparkSession, path: str) -> DataFrame:
    """How often deals move from one sales stage to the next, and how long they stay before they do.

    A deal's versions are ordered by their own time of change, whenever they were landed; of those
    with the same time the last to arrive counts. Stays last up to the deal's next stage.
    """
    lines = replay(spark, path, parse_once=True, extra={"stage": text_field("Stage")}).written_lines(DEALS.module)
    versions = lines.where("modified_time_utc IS NOT NULL").groupBy("record_id", F.col("modified_time_utc").alias("at")).agg(F.max_by("stage", "seq").alias("stage"))
    order = Window.partitionBy("record_id").orderBy("at")
    before = versions.select("*", F.lag("at").over(order).alias("_at"), F.lag("stage").over(order).alias("_stage"))
    stays = before.where("_at IS NULL OR NOT stage <=> _stage").select("record_id", "at", "stage")
    left = stays.select("record_id", F.col("stage").alias("from_stage"), F.lead("stage").over(order).alias("to_stage"), "at", F.lead("at").over(order).alias("left_at"))
    hours = F.timestamp_diff("MICROSECOND", "at", "left_at") / F.lit(3_600_000_000.0)
    return left.where("left_at IS NOT NULL").groupBy("from_stage", "to_stage").agg(
        F.count("*").alias("moves"), F.count_distinct("record_id").alias("deals"), F.avg(hours).alias("avg_hours"), F.max(hours).alias("max_hours")
    )


def pipeline_by_day(spark: SparkSession, path: str) -> DataFrame:
    """How many deals, and what total amount, stood in each sales stage at the end of every day.

    A deal leaves its stage's totals on the day when a later batch writes it again. Totals follow
    from these changes; the table isn't rebuilt for each day.
    """
    r = replay(spark, path, parse_once=True, extra={"stage": text_field("Stage"), "_amount": _amount()})
    lines = r.written_lines(DEALS.module)
    writes = lines.groupBy("record_id", "run_id").agg(F.max_by(F.struct("stage", "_amount", "last_synced_at_utc"), "seq").alias("w"))
    following = F.lead(F.to_date("w.last_synced_at_utc")).over(Window.partitionBy("record_id").orderBy("run_id"))
    writes = writes.select(F.col("w.stage").alias("stage"), "w._amount", F.to_date("w.last_synced_at_utc").alias("day"), following.alias("until"))
    change = lambda day, sign: F.struct(F.col(day).alias("at"), F.lit(sign).alias("sign"))
    changes = writes.where("until IS NULL OR until > day").select("stage", "_amount", F.inline(F.array(change("day", 1), change("until", -1)))).where("at IS NOT NULL")
    per_day = changes.groupBy("stage", "at").agg(
        F.sum("sign").alias("deals"), F.sum(F.when(F.col("_amount").isNotNull(), F.col("sign"))).alias("known"), F.sum(F.col("_amount") * F.col("sign")).cast("decimal(38,6)").alias("amount")
    )
    order = Window.partitionBy("stage").orderBy("at")
    total = lambda column: F.sum(column).over(order)
    last_day = r.written_runs(DEALS.module).agg(F.max(F.to_date("started_at")).alias("last_day"))
    held = per_day.select(
        "stage", "at", F.lead("at").over(order).alias("next"), total("deals").alias("deals"), total("known").alias("known"), total("amount").cast("decimal(38,6)").alias("amount")
    ).where("deals > 0").crossJoin(last_day)  # one row
    days = F.sequence(F.col("at"), F.coalesce(F.date_sub("next", 1), F.col("last_day")))
    return held.select(F.explode(days).alias("day_utc"), "stage", "deals", F.when(F.col("known") > 0, F.col("amount")).alias("amount"))


def account_overview(spark: SparkSession, path: str) -> DataFrame:
    """Each customer company with its contacts, the deals linked through them and the latest change.

    Contacts without an account, and deals whose contact isn't stored or has none, form one group.
    """
    fields = {
        "_account": object_field("Account_Name", "id"), "_name": object_field("Account_Name", "name", strings_only=True),
        "_contact": object_field("Contact_Name", "id"), "_amount": _amount(),
    }
    r = replay(spark, path, parse_once=True, extra=fields)
    contacts = r.final_rows(CONTACTS.module).select("record_id", "_account", F.when(F.col("_account").isNotNull(), F.col("_name")).alias("_name"), "modified_time_utc")
    deals = r.final_rows(DEALS.module).select("_contact", "_amount", "modified_time_utc")
    linked = deals.join(contacts.select(F.col("record_id").alias("_contact"), "_account"), "_contact", "left")
    rows = contacts.select("_account", "_name", F.lit(None).cast("decimal(38,6)").alias("_amount"), "modified_time_utc", F.lit(1).alias("c"), F.lit(0).alias("d"))
    rows = rows.unionByName(linked.select("_account", F.lit(None).cast("string").alias("_name"), "_amount", "modified_time_utc", F.lit(0).alias("c"), F.lit(1).alias("d")))
    return rows.groupBy(F.col("_account").alias("account_id")).agg(
        F.max("_name").alias("account_name"), F.sum("c").alias("contacts"), F.sum("d").alias("deals"),
        F.sum("_amount").cast("decimal(38,6)").alias("amount"), F.max("modified_time_utc").alias("last_modified"),
    )
