"""DataFrame -> DataFrame building blocks.

profile   per-column counts (missing, NULL, distinct) in one pass over the table
stats     histograms, covariance and correlation (moment sums by NULL pattern),
          approximate quantiles and distinct counts
ranking   top-k, rows at the maximum, positions and ranks over a global order
joins     size-checked broadcast lookup
merge     latest record per key, and upserts into a stored table
sampling  seeded Bernoulli samples and key-hash train/test splits
cleaning  fitted imputers and exact missing-token replacement
preparation  the whole table preparation (column filters, imputation, encoding) as one fit
features  string indexing, one-hot encoding, vector assembly, normalization
models    linear regression, metrics, cross-validation and k-means
sets      stacking tables, and user-defined row expansion
"""
