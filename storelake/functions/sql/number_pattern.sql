-- The spelling of a decimal number.
' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'
