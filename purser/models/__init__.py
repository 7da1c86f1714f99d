"""Binary classification: column roles, design matrix, splits, logit and probit fits, and metrics."""
