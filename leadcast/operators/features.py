"""Per-lead training features: RFM, products, CRM, the category vocabulary and the feature matrix.

The product and CRM one-hot features depend on the categories present, so they are
``map<string,double>`` columns keyed by a category vocabulary.  The vocabulary is
derived once (a distinct over one column, a few values), frozen with the model, and
reused when scoring so the feature layout never depends on the day's data.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadcast.functions.columns import DateLike, as_date, clip, left_closed_bins, right_closed_bins
from leadcast.operators.behavior import TRAINING_BEHAVIOR_COLUMNS, training_behavior

# RFM parameters: clip ranges, premium tier edges (left-closed) and score bins (right-closed).
RECENCY_MAX_DAYS = 730
FREQUENCY_MAX = 50
PREMIUM_TIER_EDGES = [0, 500, 2000, 5000, 15000, float("inf")]
PREMIUM_TIER_LABELS = [0, 1, 2, 3, 4]
RECENCY_SCORE_EDGES = [0, 7, 30, 90, 180, 730]
RECENCY_SCORE_LABELS = [5, 4, 3, 2, 1]
FREQUENCY_SCORE_EDGES = [-1, 1, 3, 7, 15, 50]
FREQUENCY_SCORE_LABELS = [1, 2, 3, 4, 5]

#: Ordinal income bands (exact match); any other value or NULL gives -1.
INCOME_BANDS = {"E": 0, "D": 1, "C": 2, "B": 3, "A": 4}
#: Age groups (right-closed); outside every group gives NULL.
AGE_EDGES = [0, 25, 35, 45, 60, 120]
AGE_LABELS = [0, 1, 2, 3, 4]

#: Vocabulary kinds, the column each comes from, and the feature-name prefix of its values.
VOCABULARY_KINDS = {"product_code": "has_product_", "broker_segment": "seg_", "lead_source": "src_"}

RFM_COLUMNS = ["lead_id", "recency_days", "frequency_contacts", "monetary_premium", "monetary_tier", "rfm_composite"]
PRODUCT_COLUMNS = ["lead_id", "has_product", "n_active_products"]
CRM_COLUMNS = ["lead_id", "income_band", "age_group", "seg", "src"]
MATRIX_COLUMNS = (RFM_COLUMNS + TRAINING_BEHAVIOR_COLUMNS[1:] + PRODUCT_COLUMNS[1:] + CRM_COLUMNS[1:]
                  + ["converted"])
MAP_FEATURES = {"has_product": "product_code", "seg": "broker_segment", "src": "lead_source"}


@dataclass
class Vocabulary:
    """Sorted category values per kind; defines the map keys and the flattened feature names."""

    values: dict[str, list[str]] = field(default_factory=dict)

    def of(self, kind: str) -> list[str]:
        return self.values.get(kind, [])

    def rows(self) -> list[tuple[str, str, str, int]]:
        return [(kind, v, VOCABULARY_KINDS[kind] + v, i)
                for kind in VOCABULARY_KINDS for i, v in enumerate(self.of(kind))]

    def to_frame(self, spark) -> DataFrame:
        return spark.createDataFrame(self.rows(), "kind string, value string, column_name string, position int")

    @staticmethod
    def from_frame(df: DataFrame) -> "Vocabulary":
        values: dict[str, list[str]] = {k: [] for k in VOCABULARY_KINDS}
        for kind, value, position in sorted(df.select("kind", "value", "position").collect(),
                                            key=lambda r: (r[0], r[2])):
            values.setdefault(kind, []).append(value)
        return Vocabulary(values)


def _distinct_values(col: DataFrame, name: str) -> list[str]:
    return sorted(r[name] for r in col.distinct().collect())


def active_products(lead_products: DataFrame) -> DataFrame:
    return lead_products.where(F.col("is_active") == 1)


def product_vocabulary(lead_products: DataFrame) -> list[str]:
    """Distinct product codes of active rows, verbatim, in code-point order."""
    return _distinct_values(active_products(lead_products).select("product_code"), "product_code")


def crm_vocabulary(crm_profiles: DataFrame, column: str) -> list[str]:
    """Distinct non-NULL values of a CRM category column, verbatim, in code-point order."""
    return _distinct_values(crm_profiles.where(F.col(column).isNotNull()).select(column), column)


def derive_vocabulary(lead_products: DataFrame, crm_profiles: DataFrame) -> Vocabulary:
    """The category vocabulary of the feature matrix, from the whole input tables, in one job."""
    kinds = [active_products(lead_products).select(F.lit("product_code").alias("kind"),
                                                   F.col("product_code").alias("value"))]
    for column in ("broker_segment", "lead_source"):
        kinds.append(crm_profiles.where(F.col(column).isNotNull())
                     .select(F.lit(column).alias("kind"), F.col(column).alias("value")))
    union = kinds[0].unionByName(kinds[1]).unionByName(kinds[2]).distinct()
    values: dict[str, list[str]] = {k: [] for k in VOCABULARY_KINDS}
    for kind, value in sorted(union.collect()):
        values[kind].append(value)
    return Vocabulary(values)


def _one_hot_map(keys: list[str], hit) -> Column:
    if not keys:
        return F.create_map().cast("map<string,double>")
    names = F.array(*[F.lit(k) for k in keys])
    return F.map_from_arrays(names, F.transform(names, lambda k: F.when(hit(k), F.lit(1.0)).otherwise(F.lit(0.0))))


def constant_map(keys: list[str], value: float) -> Column:
    if not keys:
        return F.create_map().cast("map<string,double>")
    return F.map_from_arrays(F.array(*[F.lit(k) for k in keys]), F.array_repeat(F.lit(float(value)), len(keys)))


def rfm_features(leads: DataFrame, as_of: DateLike, carry: tuple[str, ...] = ()) -> DataFrame:
    """Recency, frequency and monetary features with a premium tier and the RFM composite."""
    day = F.lit(as_date(as_of))
    premium = F.when(~F.isnan("total_premium_brl"), F.col("total_premium_brl"))
    recency = clip(F.datediff(day, F.col("last_contact_date")), 0, RECENCY_MAX_DAYS).cast("int")
    frequency = clip(F.col("n_contacts_total"), 0, FREQUENCY_MAX).cast("bigint")
    monetary = F.when(premium.isNotNull(), F.log1p(F.greatest(premium, F.lit(0.0))))
    tier = left_closed_bins(premium, PREMIUM_TIER_EDGES, PREMIUM_TIER_LABELS)
    r_score = right_closed_bins(recency, RECENCY_SCORE_EDGES, RECENCY_SCORE_LABELS)
    f_score = right_closed_bins(frequency, FREQUENCY_SCORE_EDGES, FREQUENCY_SCORE_LABELS)
    return leads.select(
        "lead_id", recency.alias("recency_days"), frequency.alias("frequency_contacts"),
        monetary.alias("monetary_premium"), tier.alias("monetary_tier"),
        ((r_score + f_score + tier) / 3.0).alias("rfm_composite"), *carry)


def product_features(lead_products: DataFrame, vocabulary: Vocabulary | None = None) -> DataFrame:
    """One 0/1 flag per vocabulary product code for each lead with an active product row."""
    active = active_products(lead_products)
    codes = vocabulary.of("product_code") if vocabulary else product_vocabulary(lead_products)
    per_lead = active.groupBy("lead_id").agg(F.collect_set("product_code").alias("_codes"))
    flags = _one_hot_map(codes, lambda c: F.array_contains(F.col("_codes"), c))
    out = per_lead.select("lead_id", flags.alias("has_product"))
    total = F.aggregate(F.map_values("has_product"), F.lit(0.0), lambda acc, x: acc + x)
    return out.select("lead_id", "has_product", total.alias("n_active_products"))


def crm_features(crm_profiles: DataFrame, vocabulary: Vocabulary | None = None) -> DataFrame:
    """Ordinal income band, age group and one-hot broker segment and lead source per CRM row."""
    vocab = vocabulary or Vocabulary({c: crm_vocabulary(crm_profiles, c) for c in ("broker_segment", "lead_source")})
    band = F.col("customer_income_band")
    income = None
    for value, code in INCOME_BANDS.items():
        income = (F.when(band == value, F.lit(float(code))) if income is None
                  else income.when(band == value, F.lit(float(code))))
    income = income.otherwise(F.lit(-1.0))
    age = right_closed_bins(F.col("customer_age"), AGE_EDGES, AGE_LABELS)
    seg = _one_hot_map(vocab.of("broker_segment"), lambda v: F.col("broker_segment") == v)
    src = _one_hot_map(vocab.of("lead_source"), lambda v: F.col("lead_source") == v)
    return crm_profiles.select("lead_id", income.alias("income_band"), age.alias("age_group"),
                               seg.alias("seg"), src.alias("src"))


def lead_key_checks(leads: DataFrame, others: dict[str, DataFrame]) -> DataFrame:
    """Per input table: rows, NULL ids, repeated ids and ids unknown to ``leads``; and whether it is valid."""
    known = leads.select("lead_id").where(F.col("lead_id").isNotNull()).distinct().withColumn("_known", F.lit(True))
    frames = []
    for name, df in [("leads", leads), *others.items()]:
        ids = df.groupBy("lead_id").agg(F.count(F.lit(1)).alias("_n"))
        if name != "leads":
            ids = ids.join(known, "lead_id", "left")
        else:
            ids = ids.withColumn("_known", F.lit(True))
        present = F.col("lead_id").isNotNull()
        stats = ids.agg(
            F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n_rows"),
            F.coalesce(F.sum(F.when(~present, F.col("_n"))), F.lit(0)).cast("bigint").alias("n_null_lead_id"),
            (F.coalesce(F.sum(F.when(present, F.col("_n"))), F.lit(0))
             - F.count_if(present)).cast("bigint").alias("n_repeated_lead_id"),
            F.coalesce(F.sum(F.when(present & F.col("_known").isNull(), F.col("_n"))), F.lit(0))
            .cast("bigint").alias("n_unknown_lead_id"))
        unique = name in ("leads", "crm_profiles")
        valid = ((F.col("n_null_lead_id") == 0) & (F.col("n_repeated_lead_id") == 0)) if unique else F.lit(True)
        frames.append(stats.select(F.lit(name).alias("table_name"), "*", valid.alias("valid")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def require_valid_leads(leads: DataFrame) -> None:
    """Stop a training job when ``leads`` has a NULL or repeated lead_id."""
    row = lead_key_checks(leads, {}).first()
    if not row["valid"]:
        raise ValueError(f"leads is not valid for training: {row['n_null_lead_id']} NULL and "
                         f"{row['n_repeated_lead_id']} repeated lead_id values")


def _fill_matrix(df: DataFrame, vocab: Vocabulary, keep: list[str]) -> DataFrame:
    """Fill gaps: NULL product map -> zeros, NULL seg/src map -> -1, any other NULL -> -1."""
    cols = []
    for name in df.columns:
        c = F.col(name)
        if name in keep:
            cols.append(c)
        elif name == "has_product":
            cols.append(F.coalesce(c, constant_map(vocab.of("product_code"), 0.0)).alias(name))
        elif name in ("seg", "src"):
            cols.append(F.coalesce(c, constant_map(vocab.of(MAP_FEATURES[name]), -1.0)).alias(name))
        else:
            cols.append(F.coalesce(c, F.lit(-1).cast(df.schema[name].dataType)).alias(name))
    return df.select(*cols)


def feature_matrix(leads: DataFrame, raw_events: DataFrame, lead_products: DataFrame, crm_profiles: DataFrame,
                   as_of: DateLike, vocabulary: Vocabulary, with_label: bool = True,
                   population: DataFrame | None = None) -> DataFrame:
    """One row per lead: RFM, behaviour, product and CRM features, gaps filled, label attached.

    Every builder runs on its whole table and joins by lead_id, so rows naming unknown
    leads add nothing.  ``population`` (a frame of lead_id) restricts the rows, as for scoring.
    """
    base = leads if population is None else leads.join(population.select("lead_id"), "lead_id", "left_semi")
    rfm = rfm_features(base, as_of, carry=("converted",) if with_label else ())
    behaviour = training_behavior(raw_events, as_of)
    products = product_features(lead_products, vocabulary)
    crm = crm_features(crm_profiles, vocabulary)
    joined = (rfm.join(behaviour, "lead_id", "left").join(products, "lead_id", "left")
              .join(crm, "lead_id", "left"))
    columns = MATRIX_COLUMNS if with_label else MATRIX_COLUMNS[:-1]
    return _fill_matrix(joined.select(*columns), vocabulary, keep=["lead_id", "converted"])
