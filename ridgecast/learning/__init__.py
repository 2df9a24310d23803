"""Statistical post-processing models, trained on the archive and applied to later forecast runs."""
