"""Extract dispatches and notices from the reassignment and mail logs, without deduplicating."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, substr, when

from lanewright.operators.rejects import is_accepted
from lanewright.policy import STANDARD, Policy

# A sent email is a notice if its subject is this prefix followed by the load id.
NOTICE_SUBJECT_PREFIX = "New load "


def is_from_queue(policy: Policy = STANDARD) -> Column:
    """Return whether a reassignment attempted to move a load out of the queue."""
    return col("from_user_id") == policy.queue_user


def dispatches(reassignments: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Return the accepted reassignments out of the queue, with the assignee as ``user_id``."""
    return reassignments.filter(is_accepted() & is_from_queue(policy)).select(
        "change_id", "movement_id", col("to_user_id").alias("user_id"), "changed_at"
    )


def get_first_dispatches(
    reassignments: DataFrame, policy: Policy = STANDARD
) -> DataFrame:
    """Return the earliest dispatch time of each load as ``dispatched_at``."""
    by_load = dispatches(reassignments, policy).groupBy("movement_id")
    return by_load.agg(F.min("changed_at").alias("dispatched_at"))


def extract_notice_load_id() -> Column:
    """Extract the load id from an email's subject; null if the email is not a notice."""
    subject = col("subject")
    load_id = substr(subject, lit(len(NOTICE_SUBJECT_PREFIX) + 1))
    return when(subject.startswith(NOTICE_SUBJECT_PREFIX), load_id)


def get_sent_notices(mail_log: DataFrame) -> DataFrame:
    """Return the notices in the mail log, with the ``movement_id`` parsed from each subject."""
    return mail_log.filter(col("subject").startswith(NOTICE_SUBJECT_PREFIX)).select(
        "mail_id", extract_notice_load_id().alias("movement_id"), "sent_at"
    )
