"""Compute kernels that process a bounded chunk of data within a Spark task.

These modules run on executors, so they must not import project code outside ``inningscast.llm``.
"""
