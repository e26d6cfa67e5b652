"""Models fitted over students, items and forms: item difficulty on one scale, and form equating.

Spark sums the responses; what is left, one number per item or per form and item, is bounded by
the catalogue and solved on the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examflow.functions.conditions import is_bank_sitting
from examflow.operators.keys import version_max_points
from examflow.operators.reports import without_repeats
from examflow.session import cut_lineage


def scored_attempts(cleaned: DataFrame, item_versions: DataFrame) -> DataFrame:
    """Attempted rows, repeats left out, whose item version has maximum points: ``full`` is 1 if the score reaches them."""
    full = F.coalesce(F.col("item_score") >= F.col("max_points"), F.lit(False)).cast("int")
    return (
        without_repeats(cleaned).where("attempted")
        .join(version_max_points(item_versions), ["content_item_id", "content_item_name"])
        .withColumn("full", full)
    )


def shares_of_points(cleaned: DataFrame, item_versions: DataFrame) -> DataFrame:
    """As ``scored_attempts``, for maximum points above 0, with ``share``, the part of them that was earned."""
    return scored_attempts(cleaned, item_versions).where("max_points > 0").withColumn(
        "share", F.coalesce("item_score", F.lit(0.0)) / F.col("max_points")
    )


def student_abilities(student: np.ndarray, difficulty: np.ndarray, n: np.ndarray, full: np.ndarray, count: int) -> np.ndarray:
    """Ability of each student for given difficulties: the root of ``t = sum(x - p)``, by Newton steps of at most 1.

    The function is monotone with a slope of at least 1, so the root is unique.
    """
    t = np.zeros(count)
    for _ in range(200):
        p = 1 / (1 + np.exp(difficulty - t[student]))
        gap = np.bincount(student, full - n * p, count) - t
        step = np.clip(gap / (1 + np.bincount(student, n * p * (1 - p), count)), -1, 1)
        t += step
        if not count or np.abs(step).max() < 1e-13:
            break
    return t


def item_sums(students: DataFrame, difficulty: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """For given difficulties, with every student at the best ability: the loss, and per item the sums of p - x and of p (1 - p)."""
    size = len(difficulty)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loss, slope, curve = 0.0, np.zeros(size), np.zeros(size)
        for batch in batches:
            cells = batch.column(0)
            student = np.repeat(np.arange(len(cells)), np.diff(cells.offsets.to_numpy()))
            item, n, full = (c.to_numpy() for c in cells.flatten().flatten())
            t = student_abilities(student, difficulty[item], n, full, len(cells))
            above = t[student] - difficulty[item]
            p = 1 / (1 + np.exp(-above))
            loss += float((n * np.logaddexp(0, above) - full * above).sum() + (t**2).sum() / 2)
            slope += np.bincount(item, n * p - full, size)
            curve += np.bincount(item, n * p * (1 - p), size)
        columns = [np.arange(-1, size, dtype=np.int64), np.append(loss, slope), np.append(0.0, curve)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["item", "slope", "curve"])

    sums = students.select("cells").mapInArrow(run, "item long, slope double, curve double").groupBy("item").agg(F.sum("slope"), F.sum("curve"))
    found = np.array(sorted(tuple(r) for r in sums.collect()))
    return found[0, 1], found[1:, 1], found[1:, 2]


def minimise(
    evaluate: Callable[[np.ndarray], tuple[float, np.ndarray, np.ndarray]], size: int, students: int, tolerance: float = 1e-9, rounds: int = 200
) -> np.ndarray:
    """Minimise the loss plus half the sum of squares over item difficulties, by limited-memory quasi-Newton steps.

    The first guess of the curvature takes all students as average ones: the items' own curvature
    less what abilities give way when all difficulties move together. That gets the overall level
    right at once, so few passes over the students remain.
    """

    def total(d: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        loss, slope, curve = evaluate(d)
        # A harder item lowers p: the loss falls by p - x.
        return loss + d @ d / 2, d - slope, curve

    d = np.zeros(size)
    loss, slope, curve = total(d)
    steps: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(rounds):
        if np.abs(slope).max(initial=0) <= tolerance:
            break
        direction, weights = slope.copy(), []
        for moved, bent in reversed(steps):
            weights.append(moved @ direction / (moved @ bent))
            direction -= weights[-1] * bent
        own = 1 + curve
        scaled = curve / own
        direction = direction / own + scaled * (scaled @ direction) / (students + curve.sum() - curve @ scaled)
        for (moved, bent), weight in zip(steps, reversed(weights), strict=True):
            direction += moved * (weight - bent @ direction / (moved @ bent))
        length = 1.0
        while True:
            new_loss, new_slope, new_curve = total(d - length * direction)
            if new_loss <= loss + 1e-12 * abs(loss) or length < 1e-6:
                break
            length /= 2
        change = -length * direction
        if change @ (new_slope - slope) > 0:
            steps = [*steps[-11:], (change, new_slope - slope)]
        d, loss, slope, curve = d + change, new_loss, new_slope, new_curve
    return d


def calibrate_items(cleaned: DataFrame, item_versions: DataFrame) -> DataFrame:
    """Difficulty of every item on one scale, whatever forms and students it met.

    A student of ability t earns full points on an item of difficulty d with probability
    1 / (1 + exp(d - t)). All t and d together maximise the likelihood with standard normal priors.
    Returns per item name its attempts, full scores and ``difficulty`` (500 + 100 d).

    A student's answers are kept as counts per item, so even the most active student has no more
    than the catalogue. Each pass finds all abilities inside the tasks and sums per item.
    """
    spark = cleaned.sparkSession
    cells = scored_attempts(cleaned, item_versions).groupBy("student_id", "content_item_name").agg(
        F.count("*").alias("n"), F.sum("full").alias("full")
    )
    cells = cut_lineage(cells)
    totals = cells.groupBy("content_item_name").agg(F.sum("n").alias("attempts"), F.sum("full").alias("full_scores"))
    items = sorted(tuple(r) for r in totals.collect())
    numbers = spark.createDataFrame([(name, i) for i, (name, _, _) in enumerate(items)], "content_item_name string, item long")
    students = cut_lineage(
        cells.join(numbers, "content_item_name").groupBy("student_id").agg(F.collect_list(F.struct("item", "n", "full")).alias("cells"))
    )
    difficulty = minimise(lambda d: item_sums(students, d), len(items), students.count()) if items else []
    rows = [(*item, 500 + 100 * float(d)) for item, d in zip(items, difficulty, strict=True)]
    return spark.createDataFrame(rows, "content_item_name string, attempts long, full_scores long, difficulty double")


def form_shifts(form: np.ndarray, item: np.ndarray, n: np.ndarray, total: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least-squares shift of each form, items having levels of their own, and each form's linked group.

    The arrays hold one entry per form and item: rows and summed shares. Forms that share an item
    are linked; shifts average 0 over the rows of a group. Solved by conjugate gradients after
    item levels are eliminated.
    """
    forms, items = form.max(initial=-1) + 1, item.max(initial=-1) + 1
    group = np.arange(forms)
    while True:
        of_item = np.full(items, forms)
        np.minimum.at(of_item, item, group[form])
        lower = group.copy()
        np.minimum.at(lower, form, of_item[item])
        if (lower == group).all():
            break
        group = lower
    rows, seen = np.bincount(form, n, forms), np.bincount(item, n, items)

    def without_levels(of_cell: np.ndarray) -> np.ndarray:
        return np.bincount(form, of_cell - n * (np.bincount(item, of_cell, items) / seen)[item], forms)

    shift, left = np.zeros(forms), without_levels(total)
    limit = 1e-14 * np.abs(total).sum()
    ahead = scaled = left / rows
    for _ in range(20 * forms):
        if np.abs(left).max(initial=0) <= limit:
            break
        met = without_levels(n * ahead[form])
        length = left @ scaled / (ahead @ met)
        shift, new = shift + length * ahead, left - length * met
        new_scaled = new / rows
        ahead = new_scaled + ahead * (new @ new_scaled) / (left @ scaled)
        left, scaled = new, new_scaled
    middle = np.bincount(group, rows * shift, forms) / np.maximum(np.bincount(group, rows, forms), 1)
    return shift - middle[group], group


def equate_forms(cleaned: DataFrame, item_versions: DataFrame) -> DataFrame:
    """What average takers would score on each fixed form, so that scores on different forms compare.

    A row's share of points is the shift of its form plus the level of its item, fitted by least
    squares; forms are linked through the items they share, also by way of other forms. Returns per
    form its rows ``n``, ``linked_group`` (least form name of those linked), ``shared_items``,
    ``mean_share`` and ``equated_share`` (the mean less the form's shift). Forms of different groups
    cannot be compared.
    """
    rows = shares_of_points(cleaned.where(~is_bank_sitting()), item_versions)
    cells = rows.groupBy("template_name", "content_item_name").agg(F.count("*").alias("n"), F.sum("share").alias("total")).collect()
    names, form = np.unique([r.template_name for r in cells], return_inverse=True)
    item = np.unique([r.content_item_name for r in cells], return_inverse=True)[1]
    n, total = np.array([r.n for r in cells], dtype=float), np.array([r.total for r in cells], dtype=float)
    shift, group = form_shifts(form, item, n, total)
    size, on_forms = np.bincount(form, n), np.bincount(item)
    mean = np.bincount(form, total) / size
    shared = np.bincount(form, on_forms[item] > 1)
    result = [
        (str(names[f]), int(size[f]), str(names[group[f]]), int(shared[f]), float(mean[f]), float(mean[f] - shift[f])) for f in range(len(names))
    ]
    schema = "template_name string, n long, linked_group string, shared_items long, mean_share double, equated_share double"
    return cleaned.sparkSession.createDataFrame(result, schema)
