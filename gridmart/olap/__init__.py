"""OLAP cubes: measures on a star schema, with slice, dice, roll-up, drill-down and drill-across."""
