"""Column expressions: vector arithmetic, line formats, seeded random values and UTC periods."""
