"""Regressors. Each ``fit_*`` returns a model whose ``transform`` adds a prediction column."""
