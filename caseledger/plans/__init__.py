"""Multi-step jobs that compute whole reports and write them as datasets."""
