"""Jobs over the passenger manifest table (``passengers``).

Each job takes a session and the folder holding the tables and returns a
DataFrame; nothing is collected except where a model must be fitted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voyage.functions import derived as D
from voyage.operators import encode, model, prepare, split
from voyage.operators.quality import key_conflicts, survival_by_group as _survival_by_group
from voyage.sources.tables import read_table

PASSENGERS = "passengers"


def _passengers(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, PASSENGERS)


def select_columns(spark: SparkSession, root: str) -> DataFrame:
    """The ten model-relevant columns of every manifest row, unchanged."""
    return prepare.select_columns(_passengers(spark, root))


def drop_incomplete(spark: SparkSession, root: str) -> DataFrame:
    """Manifest rows with none of the ten model columns null or NaN."""
    return prepare.drop_incomplete(_passengers(spark, root))


def drop_reasons(spark: SparkSession, root: str) -> DataFrame:
    """Per model column: rows it makes incomplete, and rows it alone removes."""
    return prepare.drop_reasons(_passengers(spark, root))


def title(spark: SparkSession, root: str) -> DataFrame:
    return _passengers(spark, root).select("PassengerId", "Name", D.title().alias("Title"))


def family_size(spark: SparkSession, root: str) -> DataFrame:
    return _passengers(spark, root).select(
        "PassengerId", "SibSp", "Parch", D.family_size().alias("FamilySize")
    )


def age_group(spark: SparkSession, root: str) -> DataFrame:
    return _passengers(spark, root).select("PassengerId", "Age", D.age_group().alias("AgeGroup"))


def deck(spark: SparkSession, root: str) -> DataFrame:
    return _passengers(spark, root).select("PassengerId", "Cabin", D.deck().alias("Deck"))


def is_alone(spark: SparkSession, root: str) -> DataFrame:
    return _passengers(spark, root).select(
        "PassengerId", D.family_size().alias("FamilySize"), D.is_alone().alias("IsAlone")
    )


def derived_columns(spark: SparkSession, root: str) -> DataFrame:
    """Every manifest row with the five derived features appended, no filter."""
    return prepare.with_derived(_passengers(spark, root))


def passengers_prepare(spark: SparkSession, root: str) -> DataFrame:
    """Select, drop incomplete rows and derive, keeping PassengerId."""
    return prepare.prepare(_passengers(spark, root))


def survival_by_group(spark: SparkSession, root: str) -> DataFrame:
    """Survival rate per value of class, sex and the derived features."""
    return _survival_by_group(prepare.with_derived(_passengers(spark, root)))


def passenger_key_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """PassengerIds held by more than one row, with the columns that disagree."""
    return key_conflicts(_passengers(spark, root), "PassengerId", list(prepare.MANIFEST_COLUMNS))


def keyed_split(spark: SparkSession, root: str, salt: str = "split42") -> DataFrame:
    """Complete rows with a 70/30 side fixed by a hash of PassengerId."""
    rows = prepare.drop_incomplete(_passengers(spark, root))
    return split.with_split(rows, (0.7, 0.3), salt, "PassengerId").select("PassengerId", "split")


def train_test_split(spark: SparkSession, root: str, seed: int = 7) -> DataFrame:
    """Complete rows split about 70/30 at random, reproducible from ``seed``."""
    rows = prepare.drop_incomplete(_passengers(spark, root))
    return split.with_split(rows, (0.7, 0.3), split.seed_salt(seed), "PassengerId").select(
        "PassengerId", "split"
    )


def string_index(spark: SparkSession, root: str) -> DataFrame:
    """Frequency index of Sex, Embarked, Title and Deck over complete rows."""
    rows = prepare.prepare(_passengers(spark, root))
    return encode.frequency_index(rows, ["Sex", "Embarked", "Title", "Deck"])


def one_hot(spark: SparkSession, root: str) -> DataFrame:
    """Sex index and its one-hot slots (last category all zeros) per complete row."""
    rows = prepare.drop_incomplete(_passengers(spark, root))
    return encode.one_hot(rows, "Sex", "sex_index", "sex_vec", keep=["PassengerId", "Sex"])


def one_hot_embarked(spark: SparkSession, root: str) -> DataFrame:
    """Embarked index and one-hot slots per complete row, dirty variants kept apart."""
    rows = prepare.drop_incomplete(_passengers(spark, root))
    return encode.one_hot(
        rows, "Embarked", "embarked_index", "embarked_vec", keep=["PassengerId", "Embarked"]
    )


def assemble_features(spark: SparkSession, root: str) -> DataFrame:
    """The model's feature list per complete row: class, sex slots, age, family, fare."""
    rows = prepare.drop_incomplete(_passengers(spark, root))
    return encode.assemble(rows, model.SURVIVAL_MODEL, keep=["PassengerId", "Survived"])


def model_rows(spark: SparkSession, root: str) -> DataFrame:
    """Complete manifest rows usable by the model (Sex cleaned to male/female)."""
    return prepare.usable_for_model(prepare.prepare(_passengers(spark, root)))


def logistic_fit(spark: SparkSession, root: str) -> DataFrame:
    """Coefficients of the survival model fitted on all usable rows."""
    rows = model_rows(spark, root).select("PassengerId", *model.SURVIVAL_MODEL.features, "Survived")
    rows = rows.persist()
    try:
        n_rows = rows.count()
        fitted = model.fit(rows, model.SURVIVAL_MODEL)
        terms = model.coefficients(fitted, model.SURVIVAL_MODEL)
    finally:
        rows.unpersist()
    return spark.createDataFrame(
        [(t, c, n_rows) for t, c in terms], "term string, coefficient double, n_rows bigint"
    )


def score(spark: SparkSession, root: str) -> DataFrame:
    """Margin, probability and prediction of the survival model for every usable row."""
    rows = model_rows(spark, root)
    fitted = model.fit(rows, model.SURVIVAL_MODEL)
    out = model.score(fitted, rows, model.SURVIVAL_MODEL, keep=["PassengerId", "Survived"])
    return out.select("PassengerId", F.col("Survived").cast("int"), "margin", "probability", "prediction")


def unlabeled_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Predictions for usable rows without a label, from a model fitted on labeled rows."""
    people = _passengers(spark, root)
    inputs = [c for c in prepare.MODEL_COLUMNS if c != "Survived"]
    labeled = prepare.usable_for_model(prepare.drop_incomplete(people))
    unlabeled = prepare.usable_for_model(
        prepare.drop_incomplete(people.where(F.col("Survived").isNull()), inputs)
    )
    fitted = model.fit(labeled, model.SURVIVAL_MODEL)
    out = model.score(fitted, unlabeled, model.SURVIVAL_MODEL, keep=["PassengerId"])
    return out.select("PassengerId", "probability", "prediction")


# --- reference SQL (DuckDB, tables registered as views under their names) -------------

_TEN = "Survived, Pclass, Name, Sex, Age, SibSp, Parch, Fare, Cabin, Embarked"
_COMPLETE = (
    "Survived IS NOT NULL AND Pclass IS NOT NULL AND Name IS NOT NULL AND Sex IS NOT NULL "
    "AND Age IS NOT NULL AND NOT isnan(Age) AND SibSp IS NOT NULL AND Parch IS NOT NULL "
    "AND Fare IS NOT NULL AND NOT isnan(Fare) AND Cabin IS NOT NULL AND Embarked IS NOT NULL"
)
_TITLE = (
    "CASE WHEN contains(Name, 'Mr.') THEN 'Mr' WHEN contains(Name, 'Mrs.') THEN 'Mrs' "
    "WHEN contains(Name, 'Miss.') THEN 'Miss' ELSE 'Other' END"
)
_FAMILY = "(SibSp + Parch + 1)"
_AGE = "CASE WHEN Age < 18 THEN 'Child' WHEN Age >= 18 AND Age < 65 THEN 'Adult' ELSE 'Elderly' END"
_DECK = "CASE WHEN Cabin IS NOT NULL THEN substr(Cabin, 1, 1) ELSE 'Unknown' END"
_ALONE = f"CASE WHEN {_FAMILY} = 1 THEN 1 ELSE 0 END"
_DERIVED = (
    f"{_TITLE} AS Title, {_FAMILY} AS FamilySize, {_AGE} AS AgeGroup, {_DECK} AS Deck, "
    f"{_ALONE} AS IsAlone"
)


def _draw_sql(salt: str, key: str = "PassengerId") -> str:
    return f"CAST('0x' || substr(md5('{salt}:' || CAST({key} AS VARCHAR)), 1, 8) AS BIGINT)"


SELECT_COLUMNS_SQL = f"SELECT {_TEN} FROM passengers"
DROP_INCOMPLETE_SQL = f"SELECT PassengerId, {_TEN} FROM passengers WHERE {_COMPLETE}"
TITLE_SQL = f"SELECT PassengerId, Name, {_TITLE} AS Title FROM passengers"
FAMILY_SIZE_SQL = f"SELECT PassengerId, SibSp, Parch, {_FAMILY} AS FamilySize FROM passengers"
AGE_GROUP_SQL = f"SELECT PassengerId, Age, {_AGE} AS AgeGroup FROM passengers"
DECK_SQL = f"SELECT PassengerId, Cabin, {_DECK} AS Deck FROM passengers"
IS_ALONE_SQL = f"SELECT PassengerId, {_FAMILY} AS FamilySize, {_ALONE} AS IsAlone FROM passengers"
DERIVED_COLUMNS_SQL = f"SELECT *, {_DERIVED} FROM passengers"
PASSENGERS_PREPARE_SQL = f"SELECT PassengerId, {_TEN}, {_DERIVED} FROM passengers WHERE {_COMPLETE}"
KEYED_SPLIT_SQL = (
    f"SELECT PassengerId, CASE WHEN {_draw_sql('split42')} < 3006477107 THEN 'train' ELSE 'test' END "
    f"AS split FROM passengers WHERE {_COMPLETE}"
)
TRAIN_TEST_SPLIT_SQL = (
    f"SELECT PassengerId, CASE WHEN {_draw_sql('seed7')} < 3006477107 THEN 'train' ELSE 'test' END "
    f"AS split FROM passengers WHERE {_COMPLETE}"
)


def _drop_reasons_sql() -> str:
    cols = prepare.MODEL_COLUMNS
    floats = ("Age", "Fare")

    def miss(c: str) -> str:
        return f"({c} IS NULL OR isnan({c}))" if c in floats else f"({c} IS NULL)"

    n_missing = " + ".join(f"CAST({miss(c)} AS INTEGER)" for c in cols)
    parts = []
    for c in cols:
        nan = f"CAST(sum(CAST(isnan({c}) AS INTEGER)) AS BIGINT)" if c in floats else "CAST(0 AS BIGINT)"
        parts.append(
            f"SELECT '{c}' AS column_name, CAST(sum(CAST({c} IS NULL AS INTEGER)) AS BIGINT) AS null_rows, "
            f"coalesce({nan}, 0) AS nan_rows, "
            f"CAST(sum(CAST({miss(c)} AND ({n_missing}) = 1 AS INTEGER)) AS BIGINT) AS only_cause FROM passengers"
        )
    any_nan = " OR ".join(f"coalesce(isnan({c}), false)" for c in floats)
    parts.append(
        f"SELECT '*' AS column_name, CAST(sum(CAST(({n_missing}) > 0 AS INTEGER)) AS BIGINT) AS null_rows, "
        f"CAST(sum(CAST({any_nan} AS INTEGER)) AS BIGINT) AS nan_rows, "
        f"CAST(sum(CAST(({n_missing}) = 1 AS INTEGER)) AS BIGINT) AS only_cause FROM passengers"
    )
    return "\nUNION ALL\n".join(parts)


DROP_REASONS_SQL = _drop_reasons_sql()

SURVIVAL_BY_GROUP_SQL = "\nUNION ALL\n".join(
    f"SELECT '{f}' AS feature, v AS value, CAST(count(*) AS BIGINT) AS passengers, "
    f"CAST(sum(Survived) AS BIGINT) AS survived, CAST(sum(Survived) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS rate "
    f"FROM (SELECT Survived, CAST({e} AS VARCHAR) AS v FROM passengers WHERE Survived IN (0, 1)) GROUP BY v"
    for f, e in (("Pclass", "Pclass"), ("Sex", "Sex"), ("Title", _TITLE), ("AgeGroup", _AGE),
                 ("Deck", _DECK), ("IsAlone", _ALONE))
)


def _key_conflicts_sql() -> str:
    others = [c for c in prepare.MANIFEST_COLUMNS if c != "PassengerId"]
    diffs = ", ".join(
        f"CASE WHEN (count({c}) > 0 AND count({c}) < count(*)) OR min({c}) <> max({c}) THEN '{c}' END"
        for c in others
    )
    return (
        "WITH v AS (SELECT *, count(*) AS n FROM passengers GROUP BY ALL) "
        "SELECT PassengerId, CAST(sum(n) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS versions, "
        f"list_filter([{diffs}], lambda x: x IS NOT NULL) AS columns "
        "FROM v GROUP BY PassengerId HAVING sum(n) > 1"
    )


PASSENGER_KEY_CONFLICTS_SQL = _key_conflicts_sql()

STRING_INDEX_SQL = f"""
WITH p AS (SELECT Sex, Embarked, {_TITLE} AS Title, {_DECK} AS Deck FROM passengers WHERE {_COMPLETE}),
l AS (SELECT 'Sex' AS column_name, Sex AS value FROM p UNION ALL SELECT 'Embarked', Embarked FROM p
      UNION ALL SELECT 'Title', Title FROM p UNION ALL SELECT 'Deck', Deck FROM p),
c AS (SELECT column_name, value, CAST(count(*) AS BIGINT) AS frequency FROM l GROUP BY ALL)
SELECT column_name, value, frequency,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY frequency DESC, value ASC) - 1 AS DOUBLE) AS index
FROM c
"""


def _one_hot_sql(column: str, index_name: str, vec_name: str) -> str:
    return f"""
WITH r AS (SELECT * FROM passengers WHERE {_COMPLETE}),
c AS (SELECT {column} AS value, count(*) AS f FROM r GROUP BY 1),
i AS (SELECT value, row_number() OVER (ORDER BY f DESC, value ASC) - 1 AS idx, count(*) OVER () AS k FROM c)
SELECT r.PassengerId, r.{column}, CAST(i.idx AS DOUBLE) AS {index_name},
       list_transform(range(CAST(i.k - 1 AS BIGINT)),
                      lambda j: CASE WHEN j = i.idx THEN CAST(1 AS DOUBLE) ELSE CAST(0 AS DOUBLE) END) AS {vec_name}
FROM r JOIN i ON r.{column} = i.value
"""


ONE_HOT_SQL = _one_hot_sql("Sex", "sex_index", "sex_vec")
ONE_HOT_EMBARKED_SQL = _one_hot_sql("Embarked", "embarked_index", "embarked_vec")
ASSEMBLE_FEATURES_SQL = f"""
WITH r AS (SELECT * FROM passengers WHERE {_COMPLETE}),
c AS (SELECT Sex AS value, count(*) AS f FROM r GROUP BY 1),
i AS (SELECT value, row_number() OVER (ORDER BY f DESC, value ASC) - 1 AS idx, count(*) OVER () AS k FROM c)
SELECT r.PassengerId, r.Survived,
       list_concat([CAST(r.Pclass AS DOUBLE)],
                   list_transform(range(CAST(i.k - 1 AS BIGINT)),
                                  lambda j: CASE WHEN j = i.idx THEN CAST(1 AS DOUBLE) ELSE CAST(0 AS DOUBLE) END),
                   [r.Age, CAST(r.SibSp AS DOUBLE), CAST(r.Parch AS DOUBLE), r.Fare]) AS features
FROM r JOIN i ON r.Sex = i.value
"""
