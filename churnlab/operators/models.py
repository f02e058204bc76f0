"""The five churn classifiers and a uniform scoring step.

Hyperparameters default to the study's settings: logistic regression with at
most 10 iterations and no penalty; one tree of depth 5 with 32 bins; a
100-tree forest; 10 rounds of boosted trees; a linear SVM with L2 penalty 0.1
and at most 10 iterations. Tree learners take seed 42 so reruns agree.
"""

from __future__ import annotations

from pyspark.ml.classification import (DecisionTreeClassifier, GBTClassifier, LinearSVC,
                                       LogisticRegression, RandomForestClassifier)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("logistic", "tree", "forest", "gbt", "svc")


def make_classifier(kind: str, features: str = "features", label: str = "label",
                    seed: int = 42, **params):
    common = {"featuresCol": features, "labelCol": label}
    if kind == "logistic":
        est = LogisticRegression(maxIter=10, regParam=0.0, fitIntercept=True, **common)
    elif kind == "tree":
        est = DecisionTreeClassifier(maxDepth=5, maxBins=32, minInstancesPerNode=1,
                                     impurity="gini", seed=seed, **common)
    elif kind == "forest":
        # Each row's place in every tree is kept, or each level would lead all rows down all trees again.
        est = RandomForestClassifier(numTrees=100, maxDepth=5, maxBins=32, impurity="gini", cacheNodeIds=True,
                                     bootstrap=True, featureSubsetStrategy="auto", seed=seed, **common)
    elif kind == "gbt":
        est = GBTClassifier(maxIter=10, maxDepth=5, stepSize=0.1, lossType="logistic",
                            featureSubsetStrategy="all", seed=seed, **common)
    elif kind == "svc":
        est = LinearSVC(maxIter=10, regParam=0.1, fitIntercept=True, **common)
    else:
        raise ValueError(f"unknown classifier kind {kind!r}; expected one of {KINDS}")
    return est.setParams(**params) if params else est


def fit_classifier(train: DataFrame, kind: str, features: str = "features", label: str = "label",
                   seed: int = 42, **params):
    return make_classifier(kind, features, label, seed, **params).fit(train)


def score_column(kind: str):
    """Positive-class score: probability for probabilistic models, the margin for the SVM."""
    if kind == "svc":
        return vector_to_array(F.col("rawPrediction"))[1]
    return vector_to_array(F.col("probability"))[1]


#: Columns of the models' own outputs: a value per class.
OUTPUTS = ("rawPrediction", "probability")


def predict(model, df: DataFrame, kind: str) -> DataFrame:
    """Append ``rawPrediction``, ``probability`` (null for the SVM), ``score`` and ``prediction`` (0.0/1.0) to ``df``."""
    out = model.transform(df).withColumn("score", score_column(kind))
    return out if "probability" in out.columns else out.withColumn("probability", F.lit(None).cast(VectorUDT()))


def load_model(kind: str, path: str):
    from pyspark.ml.classification import (DecisionTreeClassificationModel, GBTClassificationModel,
                                           LinearSVCModel, LogisticRegressionModel,
                                           RandomForestClassificationModel)
    cls = {"logistic": LogisticRegressionModel, "tree": DecisionTreeClassificationModel,
           "forest": RandomForestClassificationModel, "gbt": GBTClassificationModel,
           "svc": LinearSVCModel}[kind]
    return cls.load(path)
