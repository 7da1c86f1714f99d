"""Bundle fitted models with their feature encoding for training, serialization and scoring."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import DataFrame

from purser.functions.columns import column
from purser.functions.numeric import zero_below
from purser.models.design import FeatureEncoder
from purser.models.fit import FitResult
from purser.models.links import LINKS
from purser.models.metrics import predict_class
from purser.models.regression import ModelSpec, fit_models
from purser.models.roles import labelled_rows

# Probabilities below this value are reported as 0.
MIN_PROBABILITY = 1e-9


@dataclass(frozen=True)
class Classifier:
    """A shared feature encoder and one fitted model per link function."""

    label: str
    design: FeatureEncoder
    fits: dict[str, FitResult]

    @classmethod
    def train(
        cls,
        df: DataFrame,
        label: str,
        features: Sequence[str],
        links: Sequence[str] = tuple(LINKS),
    ) -> Classifier:
        """Fit the feature encoder and the models on all rows whose label is 0 or 1."""
        encoder = FeatureEncoder.fit(labelled_rows(df, label), features)
        specs = {link: ModelSpec(link) for link in links}
        return cls(label, encoder, fit_models(df, label, encoder.terms(df), specs))

    def predict(self, df: DataFrame) -> DataFrame:
        """Add `<link>_prob` and `<link>_class` for each model to a batch or streaming DataFrame."""
        terms = self.design.terms(df)
        for link, fit in self.fits.items():
            prob_col = f"{link}_prob"
            df = fit.predict(df, terms, prob_col).withColumns(
                {
                    prob_col: zero_below(column(prob_col), MIN_PROBABILITY),
                    f"{link}_class": predict_class(column(prob_col)),
                }
            )
        return df

    def to_document(self) -> dict[str, Any]:
        """Serialize the classifier to a JSON-compatible dict."""
        return asdict(self)

    @classmethod
    def from_document(cls, document: dict[str, Any]) -> Classifier:
        """Deserialize a classifier from the output of `to_document`."""
        fits = {link: FitResult(**fit) for link, fit in document["fits"].items()}
        return cls(document["label"], FeatureEncoder(**document["design"]), fits)
