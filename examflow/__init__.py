"""examflow: exam-delivery analytics on Spark.

Turns item event logs into response tables, tracks answer-key versions, applies an ordered
set of cleaning rules with a full account of what each removed, and produces matrices,
item difficulty, sitting and student scores and data-quality audits, all as DataFrame
transformations.
"""
