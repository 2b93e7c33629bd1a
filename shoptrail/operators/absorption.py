"""The probability of absorption in a winning outcome, for absorbing Markov chains of any size.

Plain iteration needs as many passes as the longest walks have transitions. Instead, self-loops are
removed by renormalising, and paths of states with low out-degree (``in_corridor``) are halved in
length on each pass. The remaining well-connected chain is solved by GMRES (Saad and Schultz, 1986),
where a nearly closed group of states costs only one extra iteration. Each pass is a join over the
sparse transition table; only inner products are collected to the driver.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    count,
    element_at,
    least,
    lit,
    struct,
    when,
    zip_with,
)

from shoptrail.operators.combining import join_lookup, semi_join
from shoptrail.workspace import materialize

TOLERANCE = 1e-13
MAX_BYPASS_OUT_DEGREE = 4
# Less likely transitions into low-degree states do not slow the solver, so are not worth a pass.
SIGNIFICANT_TRANSITION_THRESHOLD = 0.1


def _normalize_transitions(transitions: DataFrame) -> DataFrame:
    """Drop self-loops, merge parallel transitions and scale each state's weights to sum to 1."""
    state_window = Window.partitionBy("state")
    out_weight = F.sum("weight").over(state_window)
    probabilities = (
        transitions.filter(~col("state").eqNullSafe(col("next")))
        .groupBy("state", "next")
        .agg(F.sum("weight").alias("weight"), F.sum("wins").alias("wins"))
        .select(
            "state",
            "next",
            (col("weight") / out_weight).alias("weight"),
            (col("wins") / out_weight).alias("wins"),
            (count("next").over(state_window) <= MAX_BYPASS_OUT_DEGREE).alias(
                "in_corridor"
            ),
        )
    )
    return materialize(probabilities, "chain")


def _bypass_low_degree_states(chain: DataFrame) -> DataFrame:
    """Repeatedly replace all transitions into low-degree states with their outgoing transitions."""
    while True:
        outgoing = chain.filter("in_corridor").select(
            col("state").alias("next"), struct("next", "weight", "wins").alias("onward")
        )
        if semi_join(
            chain.filter(col("weight") >= SIGNIFICANT_TRANSITION_THRESHOLD),
            outgoing,
            "next",
        ).isEmpty():
            return chain
        weight = col("weight")
        is_bypassed = col("onward").isNotNull()
        chain = _normalize_transitions(
            join_lookup(chain, outgoing, ["next"], "left").select(
                "state",
                when(is_bypassed, col("onward.next"))
                .otherwise(col("next"))
                .alias("next"),
                coalesce(weight * col("onward.weight"), weight).alias("weight"),
                coalesce(weight * col("onward.wins"), "wins").alias("wins"),
            )
        )


def _linear_combination(coefficients: np.ndarray) -> Column:
    """Return each state's value in a linear combination of the ``basis`` vectors."""
    terms = zip_with(
        "basis", lit(coefficients), lambda value, coefficient: value * coefficient
    )
    return aggregate(terms, lit(0.0), lambda acc, term: acc + term)


def _with_image(vectors: DataFrame, chain: DataFrame) -> DataFrame:
    """Add ``image``, the product of the transition matrix and the latest basis vector."""
    latest_vector = vectors.select(
        col("state").alias("next"), element_at("basis", -1).alias("value")
    )
    weighted_sum = F.sum(col("weight") * col("value")).alias("image")
    images = (
        join_lookup(chain, latest_vector, ["next"]).groupBy("state").agg(weighted_sum)
    )
    return materialize(
        vectors.join(images, "state", "left").fillna({"image": 0.0}), "chain-basis"
    )


def _project(
    vectors: DataFrame, gram: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Project ``image`` onto the basis.

    Return the extended Gram matrix, the projection coefficients and the residual norm.
    """
    basis = [col("basis")[i] for i in range(len(gram) + 1)]
    image = col("image")
    dot_products = (
        array(*(F.sum(vector * other) for vector in basis))
        for other in (basis[-1], image)
    )
    latest_dots, image_dots, squared_norm = vectors.agg(
        *dot_products, F.sum(image * image)
    ).first()
    gram = np.pad(gram, (0, 1))
    gram[-1] = gram[:, -1] = latest_dots
    coefficients = np.linalg.lstsq(gram, image_dots)[0]
    # A residual lost to rounding error is overestimated, which costs at most one extra iteration.
    return (
        gram,
        coefficients,
        float(
            np.sqrt(max(squared_norm - coefficients @ image_dots, 1e-14 * squared_norm))
        ),
    )


def _solve(chain: DataFrame, tolerance: float) -> DataFrame:
    rhs = chain.groupBy("state").agg(F.sum("wins").alias("chance"))
    rhs_norm = (rhs.agg(F.sum(col("chance") ** 2)).first()[0] or 0) ** 0.5
    if not rhs_norm:
        return rhs
    vectors = rhs.select("state", array(col("chance") / rhs_norm).alias("basis"))
    gram = np.zeros((0, 0))
    hessenberg = np.zeros((1, 0))
    while True:
        vectors = _with_image(vectors, chain)
        gram, projection_coeffs, residual_norm = _project(vectors, gram)
        hessenberg = np.pad(hessenberg, (0, 1))
        hessenberg[:, -1] = [*projection_coeffs, residual_norm]
        q, r = np.linalg.qr(np.eye(*hessenberg.shape) - hessenberg, "complete")
        if abs(q[0, -1]) <= tolerance:
            solution_coeffs = np.linalg.solve(r[:-1], rhs_norm * q[0, :-1])
            return vectors.select(
                "state", _linear_combination(solution_coeffs).alias("chance")
            )
        next_vector = (
            col("image") - _linear_combination(projection_coeffs)
        ) / residual_norm
        vectors = vectors.select(
            "state", array_append("basis", next_vector).alias("basis")
        )


def compute_win_probabilities(
    transitions: DataFrame, tolerance: float = TOLERANCE
) -> DataFrame:
    """Compute the probability (``chance``) that a random walk from each ``state`` ends in a win.

    A transition from ``state`` to ``next`` is taken in proportion to its ``weight``. A null
    ``next`` means absorption, and ``wins`` is the part of that weight that counts as a win.
    Absorption must be reachable from every state. The system is solved to ``tolerance``, relative
    to the one-step win probabilities. States that cannot reach a win get exactly 0.
    """
    probabilities = _solve(
        _bypass_low_degree_states(_normalize_transitions(transitions)), tolerance
    )
    return probabilities.withColumn("chance", least(F.abs("chance"), lit(1.0)))
