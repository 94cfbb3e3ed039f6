"""Customers behind differently typed tax ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadcast.functions.columns import DateLike, as_date


def normal_tax_id(typed: Column) -> Column:
    """The digits of a tax id; null unless they are 11 (person) or 14 (company), and not all the same."""
    digits = F.regexp_replace(typed, "[^0-9]", "")
    return F.when(F.length(digits).isin(11, 14) & ~digits.rlike("^(.)\\1*$"), digits)


def identity_map(dim_customers: DataFrame) -> DataFrame:
    """Each customer record with the lowest customer id that has the same tax id, and how many share it.

    Records without a usable tax id stand alone. They take no part in the join, so a placeholder
    that many records carry is no hot key.
    """
    records = dim_customers.select("customer_id", normal_tax_id(F.col("cpf_cnpj")).alias("tax_id"))
    known = records.where("tax_id is not null")
    masters = known.groupBy("tax_id").agg(F.min("customer_id").alias("master_customer_id"), F.count("*").alias("n_records"))
    alone = records.where("tax_id is null").select(
        "customer_id", "tax_id", F.col("customer_id").alias("master_customer_id"), F.lit(1).cast("long").alias("n_records"))
    return known.join(masters, "tax_id").select("customer_id", "tax_id", "master_customer_id", "n_records").union(alone)


def opted_out_leads(dim_leads: DataFrame, dim_customers: DataFrame, as_of: DateLike) -> DataFrame:
    """Leads whose latest known status is OPTED_OUT, and all other leads of the same people.

    A person is every customer record with one master record in :func:`identity_map`. A lead
    belongs to each customer that some snapshot up to ``as_of`` names for it.
    """
    known = dim_leads.where(F.col("partition_date") <= F.lit(as_date(as_of)))
    latest = known.where("status is not null").groupBy("lead_id").agg(F.max_by("status", "partition_date").alias("status"))
    opted_out = latest.where("status = 'OPTED_OUT'").select("lead_id")
    people = (known.select("lead_id", "customer_id").distinct().join(identity_map(dim_customers), "customer_id")
              .select("lead_id", "master_customer_id"))
    gone = people.join(opted_out, "lead_id", "left_semi").select("master_customer_id").distinct()
    return opted_out.union(people.join(gone, "master_customer_id", "left_semi").select("lead_id")).distinct()
