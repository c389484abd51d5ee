"""A logistic regression risk model, saved as a pipeline that includes its feature encoding."""

import uuid
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lendpulse.operators.calendars import build_grid
from lendpulse.operators.rows import union_by_name
from lendpulse.sources.files import Folder

_NUM_HASH_FEATURES = 256


def train(
    train_df: DataFrame,
    label_col: str,
    numbers: Sequence[str],
    categories: Sequence[str],
    path: str,
) -> PipelineModel:
    """Fit a classifier for the boolean `label_col` and save it as the latest model version at `path`.

    Categorical features are hashed, which avoids an indexing pass and handles unseen values. The numeric
    features in `numbers` should be zero for a typical example. One such example per class is added as a prior,
    which keeps the fit well defined when the training data is empty or has only one class.
    """
    prior = build_grid(
        train_df.sparkSession,
        **{label_col: [False, True]},
        **{name: [0.0] for name in numbers},
    )
    labeled = union_by_name([train_df, prior]).select(
        col(label_col).cast("double").alias("label"), *numbers, *categories
    )
    stages = [
        FeatureHasher(
            inputCols=list(categories),
            outputCol="hashed",
            numFeatures=_NUM_HASH_FEATURES,
        ),
        VectorAssembler(inputCols=[*numbers, "hashed"], outputCol="features"),
        LogisticRegression(
            regParam=0.001, maxIter=50, tol=1e-5, probabilityCol="chances"
        ),
    ]
    model = Pipeline(stages=stages).fit(labeled)
    folder = Folder(train_df.sparkSession, path)
    model_dir = f"models/{uuid.uuid4().hex}"
    model.save(folder / model_dir)
    # Write the version pointer last so that it never references a partially saved model.
    versions = _list_versions(folder)
    folder.create_text(
        f"versions/{int(versions[-1]) + 1 if versions else 1:012d}", model_dir
    )
    return model


def model_exists(spark: SparkSession, path: str) -> bool:
    """Return whether `train` has saved a model at `path`."""
    return bool(_list_versions(Folder(spark, path)))


def saved(spark: SparkSession, path: str) -> PipelineModel:
    """Load the latest model version that `train` saved at `path`."""
    folder = Folder(spark, path)
    if not (versions := _list_versions(folder)):
        raise FileNotFoundError(f"there is no model at {path}")
    return PipelineModel.load(folder / folder.read_text(f"versions/{versions[-1]}"))


def _list_versions(folder: Folder) -> list[str]:
    return [name for name in folder.names_in("versions") if name.isdigit()]


def score(model: PipelineModel, cases: DataFrame) -> DataFrame:
    """Add the predicted `probability` of the positive class to each row."""
    return model.transform(cases).select(
        *cases.columns, vector_to_array("chances")[1].alias("probability")
    )
