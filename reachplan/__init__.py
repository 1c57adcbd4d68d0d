"""reachplan: plan a health bureau's screening outreach on Spark.

From screening history, socio-economic status, invitation-call history and
this round's invitation roster, the package cleans and joins the records,
builds per-person features, routes clear cases by rule, scores the rest with
an oversampled gradient-boosted tree model and writes six outreach lists:
whom to phone for a first screening, whom to phone (high or low potential),
whom to text, whose number failed, and who cannot be assessed.

Every step is a DataFrame-to-DataFrame function, so each runs as a Spark job
that partitions and shuffles on the person key. ``reachplan.plans.outreach``
ties the steps into one run.
"""
