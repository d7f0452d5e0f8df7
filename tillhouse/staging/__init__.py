"""The staging layer: raw tables cleaned and typed once for all downstream jobs."""
