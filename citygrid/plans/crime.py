"""Crime complaints: clean complaints and daily variety plus borough, outcome and level counts.

The day is the offence start date; a blank or unreadable date forms one unknown-day row, and
offences reported late with years before the feed's span keep their own days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citygrid.functions.text import fill_label
from citygrid.operators.aggregate import category_counts, distinct_counts, sort_chronological
from citygrid.sources.tables import read_raw

TABLE = "crime_complaints"

MISSING = ("nan",)

DISTINCT_FEATURES = {"PREM_TYP_DESC": "premises", "JURIS_DESC": "jurisdiction",
                     "OFNS_DESC": "offence"}
BOROUGH_FEATURES = {"STATEN_ISLAND": "STATEN ISLAND", "QUEENS": "QUEENS", "BRONX": "BRONX",
                    "BROOKLYN": "BROOKLYN", "MANHATTAN": "MANHATTAN"}
OUTCOME_FEATURES = {"COMPLETED": "COMPLETED", "ATTEMPTED": "ATTEMPTED"}
LEVEL_FEATURES = {"MISDEMEANOR": "MISDEMEANOR", "FELONY": "FELONY", "VIOLATION": "VIOLATION"}

FEATURES = (list(DISTINCT_FEATURES) + list(BOROUGH_FEATURES) + list(OUTCOME_FEATURES)
            + list(LEVEL_FEATURES))
BOROUGHS = ["BRONX", "BROOKLYN", "MANHATTAN", "QUEENS", "STATEN_ISLAND"]


def day_column() -> F.Column:
    """The offence start day: cmplnt_fr_dt read as MM/dd/yyyy."""
    return F.try_to_date("cmplnt_fr_dt", "MM/dd/yyyy")


def clean(raw: DataFrame) -> DataFrame:
    """One typed row per complaint with filled labels."""
    return raw.select(
        "cmplnt_num",
        day_column().alias("day"),
        fill_label("ofns_desc", MISSING).alias("offence"),
        fill_label("crm_atpt_cptd_cd", MISSING).alias("outcome"),
        F.col("law_cat_cd").alias("level"),
        fill_label("juris_desc", MISSING).alias("jurisdiction"),
        fill_label("boro_nm", MISSING).alias("borough"),
        fill_label("prem_typ_desc", MISSING).alias("premises"))


def daily(raw: DataFrame) -> DataFrame:
    """Features per offence start day."""
    complaints = clean(raw)
    return complaints.groupBy("day").agg(
        *distinct_counts(DISTINCT_FEATURES),
        *category_counts("borough", BOROUGH_FEATURES),
        *category_counts("outcome", OUTCOME_FEATURES),
        *category_counts("level", LEVEL_FEATURES),
    ).select("day", *FEATURES)


def run_clean(spark: SparkSession, location: str) -> DataFrame:
    return clean(read_raw(spark, location, TABLE))


def run_daily(spark: SparkSession, location: str) -> DataFrame:
    return sort_chronological(daily(read_raw(spark, location, TABLE)), ["day"])


# DuckDB statement stating what daily returns, over a view named crime_complaints.
DAILY_SQL = """
WITH c AS (
  SELECT try_strptime(cmplnt_fr_dt, '%m/%d/%Y')::DATE AS day,
    CASE WHEN prem_typ_desc IS NULL OR trim(prem_typ_desc) = '' OR prem_typ_desc = 'nan' THEN 'NotSpecified' ELSE prem_typ_desc END AS premises,
    CASE WHEN juris_desc IS NULL OR trim(juris_desc) = '' OR juris_desc = 'nan' THEN 'NotSpecified' ELSE juris_desc END AS jurisdiction,
    CASE WHEN ofns_desc IS NULL OR trim(ofns_desc) = '' OR ofns_desc = 'nan' THEN 'NotSpecified' ELSE ofns_desc END AS offence,
    boro_nm, crm_atpt_cptd_cd, law_cat_cd
  FROM crime_complaints
)
SELECT day,
  count(DISTINCT premises) AS PREM_TYP_DESC, count(DISTINCT jurisdiction) AS JURIS_DESC,
  count(DISTINCT offence) AS OFNS_DESC,
  count(*) FILTER (WHERE boro_nm = 'STATEN ISLAND') AS STATEN_ISLAND,
  count(*) FILTER (WHERE boro_nm = 'QUEENS') AS QUEENS,
  count(*) FILTER (WHERE boro_nm = 'BRONX') AS BRONX,
  count(*) FILTER (WHERE boro_nm = 'BROOKLYN') AS BROOKLYN,
  count(*) FILTER (WHERE boro_nm = 'MANHATTAN') AS MANHATTAN,
  count(*) FILTER (WHERE crm_atpt_cptd_cd = 'COMPLETED') AS COMPLETED,
  count(*) FILTER (WHERE crm_atpt_cptd_cd = 'ATTEMPTED') AS ATTEMPTED,
  count(*) FILTER (WHERE law_cat_cd = 'MISDEMEANOR') AS MISDEMEANOR,
  count(*) FILTER (WHERE law_cat_cd = 'FELONY') AS FELONY,
  count(*) FILTER (WHERE law_cat_cd = 'VIOLATION') AS VIOLATION
FROM c GROUP BY day
"""

# DuckDB statement stating what clean returns: one row per complaint.
CLEAN_SQL = """
SELECT cmplnt_num, try_strptime(cmplnt_fr_dt, '%m/%d/%Y')::DATE AS day,
  CASE WHEN (ofns_desc IS NULL OR trim(ofns_desc, ' \t\n\r\v\f') = '') OR ofns_desc = 'nan' THEN 'NotSpecified' ELSE ofns_desc END AS offence,
  CASE WHEN (crm_atpt_cptd_cd IS NULL OR trim(crm_atpt_cptd_cd, ' \t\n\r\v\f') = '') OR crm_atpt_cptd_cd = 'nan' THEN 'NotSpecified' ELSE crm_atpt_cptd_cd END AS outcome,
  law_cat_cd AS level,
  CASE WHEN (juris_desc IS NULL OR trim(juris_desc, ' \t\n\r\v\f') = '') OR juris_desc = 'nan' THEN 'NotSpecified' ELSE juris_desc END AS jurisdiction,
  CASE WHEN (boro_nm IS NULL OR trim(boro_nm, ' \t\n\r\v\f') = '') OR boro_nm = 'nan' THEN 'NotSpecified' ELSE boro_nm END AS borough,
  CASE WHEN (prem_typ_desc IS NULL OR trim(prem_typ_desc, ' \t\n\r\v\f') = '') OR prem_typ_desc = 'nan' THEN 'NotSpecified' ELSE prem_typ_desc END AS premises
FROM crime_complaints
"""
