"""Business logic, implemented as DataFrame transformations.

Argument naming conventions: `shops` is the shop registry, `sales` holds raw sales lines, `valid` is the
output of `lines.valid_lines`, and `promotions` holds promotion definitions.
"""
