"""Portfolio analyses, implemented as DataFrame transformations. They do not publish output."""
