"""Table operators: each takes DataFrames and returns a DataFrame or a small fitted model.

They share these columns: `id bigint` (unique), `label int`, `features array<double>`,
`bins array<int>` and `cluster_no int`. Features, bins, clusters and positions are zero-indexed.
"""
