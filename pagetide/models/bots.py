"""Bot detection: score how closely each account's behaviour matches that of flagged bots."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from pagetide.events.creations import flatten_events, filter_not_null
from pagetide.functions.aggregates import named_exprs
from pagetide.workspace import materialize

HOLDOUT_PREDICATE = "user_id % 5 = 0"
DEFAULT_SCORE = 0.5

_LOG_PAGE_SIZE_SQL = "log1p(rev_len)"
_LOG_COMMENT_LENGTH_SQL = "log1p(octet_length(comment))"
_ACTIVE_SECONDS_SQL = "(double(max(event_time)) - double(min(event_time)))"

# Behavioural features only. The bot flag, groups, names and ids could leak the label.
BEHAVIOUR_FEATURES = {
    "volume": "ln(count(*))",
    "single_page": "int(count(*) = 1)",
    "experience": "log1p(max(edit_count))",
    "pause": f"log1p({_ACTIVE_SECONDS_SQL} / count(*))",
    "size": f"avg({_LOG_PAGE_SIZE_SQL})",
    "size_spread": f"sqrt(stddev_pop({_LOG_PAGE_SIZE_SQL}))",
    "note_spread": f"sqrt(stddev_pop({_LOG_COMMENT_LENGTH_SQL}))",
    "one_note": "int(count(comment) > 1 AND min(note_hash) = max(note_hash))",
    "noted_share": "avg(int(coalesce(comment, '') != ''))",
    "minor_share": "avg(int(rev_minor_edit IS true))",
    "redirect_share": "avg(int(page_is_redirect IS true))",
}
_INPUT_COLUMNS = (
    "event_time",
    "edit_count",
    "rev_len",
    "comment",
    "rev_minor_edit",
    "page_is_redirect",
)


def build_account_features(events: DataFrame) -> DataFrame:
    """Return the ``is_bot`` label, ``held_out`` flag and ``behaviour`` features for each user id.

    Features are cast to single precision to mask rounding differences from summation order.
    """
    features_sql = ", ".join(
        f"float(coalesce({expr}, 0))" for expr in BEHAVIOUR_FEATURES.values()
    )
    return (
        filter_not_null(
            flatten_events(events, "user_id", "is_bot", *_INPUT_COLUMNS), "user_id"
        )
        .selectExpr("*", "IF(comment IS NULL, NULL, xxhash64(comment)) AS note_hash")
        .groupBy("user_id")
        .agg(
            *named_exprs(
                is_bot="bool_or(is_bot)",
                held_out=HOLDOUT_PREDICATE,
                behaviour=f"array({features_sql})",
            )
        )
    )


def score_accounts(events: DataFrame) -> DataFrame:
    """Compute each user's bot ``score`` from 0 to 1 by logistic regression on their behaviour.

    The model is trained on labelled users outside the holdout set, which is kept for evaluation.
    A high score without the bot flag suggests an undeclared bot. If the training set lacks either
    bots or humans, every user gets ``DEFAULT_SCORE``.
    """
    accounts = materialize(build_account_features(events))
    train_df = accounts.filter("NOT held_out AND is_bot IS NOT NULL").select(
        array_to_vector(col("behaviour")).alias("features"),
        *named_exprs(label="double(is_bot)"),
    )
    (has_both_classes,) = train_df.selectExpr("min(label) < max(label)").first()
    score = _fit_score_expr(train_df) if has_both_classes else lit(DEFAULT_SCORE)
    return accounts.select("user_id", "is_bot", "held_out", score.alias("score"))


def _fit_score_expr(train_df: DataFrame) -> Column:
    """Fit the model and return it as an expression, with float32 weights for reproducibility."""
    model = LogisticRegression(regParam=0.003, tol=1e-3).fit(train_df)
    weights = [model.intercept, *model.coefficients]
    inputs = ["1", *(f"behaviour[{i}]" for i in range(len(BEHAVIOUR_FEATURES)))]
    margin = " + ".join(
        f"float({weight:.17e}) * double({x})" for weight, x in zip(weights, inputs)
    )
    return F.expr(f"1 / (1 + exp(-({margin})))")
