"""DataFrame-to-DataFrame transforms: cleansing, turnover, Form 101 and checks."""
