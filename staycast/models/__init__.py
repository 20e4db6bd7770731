"""Model training, persistence and inference.

Spark stores and distributes the input windows. Each task processes only batches from its own partition, and
the size of its result scales with the model rather than the data.
"""
