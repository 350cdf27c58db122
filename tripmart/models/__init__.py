"""Models trained on trip data.

Spark aggregates trips into bounded-size sufficient statistics and scores them with native column
expressions. Trip rows stay on the executors, and no sampling is used.
"""
