"""DataFrame operators: filters, KPIs, buckets, the detector, segments, quality."""
