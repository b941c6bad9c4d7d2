"""Generic DataFrame transformations for the warehouse, independent of the racing domain.

They use no broadcast hints: a join side is broadcast only when Spark finds it below the broadcast
threshold, and is shuffled otherwise.
"""
