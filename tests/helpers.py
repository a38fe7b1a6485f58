"""Building small landing folders of text files for tests."""

from __future__ import annotations

import os


def write_file(root: str, name: str, lines: list[str], line_end: str = "\n") -> str:
    path = os.path.join(root, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as out:
        out.write(line_end.join(lines) + line_end)
    return path


def write_landing(root: str, headers: list[str], details: list[str], targets: list[str]) -> str:
    """One file per dataset, each with a title line first."""
    write_file(root, "list_of_orders/2018/04/01/lo-1.csv", ["Order ID,Order Date,CustomerName,State,City", *headers])
    write_file(
        root,
        "order_details/2018/04/02/od-1.csv",
        ["Order ID,Amount,Profit,Quantity,Category,Sub-Category", *details],
        "\r\n",
    )
    write_file(root, "sales_target/sales_target.csv", ["Month of Order Date,Category,Target", *targets])
    return root
