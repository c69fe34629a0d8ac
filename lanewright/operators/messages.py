"""Build outbox rows for the morning digest and assignment notice emails."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    lit,
    octet_length,
    raise_error,
    sha2,
    sort_array,
    spark_partition_id,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from lanewright.functions.text import escape_html, fill_template
from lanewright.functions.times import timestamp_literal

# Placeholders in the digest and notice templates.
REP_LIST_TOKEN = "{{user-list}}"
LOAD_ID_TOKEN = "{{ order_id }}"

# Maximum rep list size in bytes. A message is a single value, and Spark cannot hold one much larger.
LONGEST_LIST = 1 << 30


@dataclass(frozen=True)
class Template:
    """Email template for one kind of message."""

    kind: str
    subject: str
    body: str
    recipients: tuple[str, ...] = ()


def get_template(templates: DataFrame, kind: str) -> Template:
    """Return the template for the given message kind."""
    row = templates.filter(col("kind") == kind).first()
    if row is None:
        raise LookupError(f"there is no mail template of kind {kind!r}")
    recipients = tuple(
        address for address in row.to_addresses or () if address is not None
    )
    return Template(kind, row.subject, row.body, recipients)


def rep_list(reps: DataFrame) -> DataFrame:
    """Return one row with ``rep_count`` and ``rep_list``, the sorted rep ids rendered as HTML.

    Ids are sorted and escaped per range partition, so the final task only concatenates the
    rendered fragments. The job fails if the list is too large for a single value.
    """
    entry_html = concat(lit("<div>"), escape_html(col("user_id")), lit("</div>"))

    def concat_sorted(html_col: Column | str) -> Column:
        sorted_parts = sort_array(collect_list(struct("user_id", html_col)))
        return array_join(sorted_parts["html"], "")

    fragments = (
        reps.select("user_id")
        .repartitionByRange("user_id")
        .groupBy(spark_partition_id())
        .agg(
            F.min("user_id").alias("user_id"),
            count("*").alias("reps"),
            concat_sorted(entry_html.alias("html")).alias("html"),
        )
    )
    exceeds_limit = F.sum(octet_length("html")) > LONGEST_LIST
    size_guard = when(
        exceeds_limit, raise_error("the list of reps does not fit into one message")
    )
    return fragments.agg(
        zeroifnull(F.sum("reps")).alias("rep_count"),
        size_guard.otherwise(concat_sorted("html")).alias("rep_list"),
    )


def digest(reps: DataFrame, template: Template, run_at: datetime) -> DataFrame:
    """Build the single digest message listing ``reps``; it is sent even if the list is empty."""
    return _build_outbox_rows(
        rep_list(reps).withColumn("run_at", timestamp_literal(run_at)),
        template,
        about=lit(0),
        to_addresses=lit(list(template.recipients)),
        cc_addresses=array(),
        subject=lit(template.subject),
        body=fill_template(template.body, REP_LIST_TOKEN, col("rep_list")),
    )


def notices(assignments: DataFrame, reps: DataFrame, template: Template) -> DataFrame:
    """Build one message per assignment, addressed to the rep with the manager in CC.

    ``assignments`` has ``movement_id``, ``user_id`` and the cycle's ``run_at``. If an address is
    missing, the message is still created with that recipient list empty.
    """
    load_id = col("movement_id")
    return _build_outbox_rows(
        assignments.join(
            reps.select("user_id", "email", "manager_email"), "user_id", "left"
        ),
        template,
        about=load_id,
        to_addresses=array_compact(array("email")),
        cc_addresses=array_compact(array("manager_email")),
        subject=fill_template(template.subject, LOAD_ID_TOKEN, load_id),
        body=fill_template(template.body, LOAD_ID_TOKEN, escape_html(load_id)),
    )


def _build_outbox_rows(
    df: DataFrame,
    template: Template,
    *,
    about: Column,
    to_addresses: Column,
    cc_addresses: Column,
    subject: Column,
    body: Column,
) -> DataFrame:
    """Build outbox rows. The id hashes kind, run time and ``about`` so a mailer can deduplicate."""

    def column_or_null(name: str, data_type: str) -> Column:
        return (
            (col(name) if name in df.columns else lit(None)).cast(data_type).alias(name)
        )

    idempotency_key = concat_ws("|", lit(template.kind), unix_micros("run_at"), about)
    return df.select(
        sha2(idempotency_key, 256).alias("message_id"),
        lit(template.kind).alias("kind"),
        to_addresses.cast("array<string>").alias("to_addresses"),
        cc_addresses.cast("array<string>").alias("cc_addresses"),
        subject.alias("subject"),
        body.alias("body"),
        col("run_at").alias("created_at"),
        column_or_null("movement_id", "string"),
        column_or_null("user_id", "string"),
        column_or_null("rep_count", "bigint"),
    )
