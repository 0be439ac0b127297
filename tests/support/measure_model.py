"""Reference implementation of the measures that rescans all order lines for each cell."""

from calendar import monthrange
from collections import Counter
from dataclasses import dataclass, replace
from datetime import date, timedelta

from tidemart.measures.star import CUSTOMER, DATE, PRODUCT


def make_calendar_row(day):
    return {
        "calendar_date": day,
        "month_start": day.replace(day=1),
        "calendar_year": day.year,
        "calendar_month": day.month,
        "quarter_name": f"Q{(day.month + 2) // 3}",
        "is_weekend": day.weekday() >= 5,
    }


def date_range(start, end):
    return [start + timedelta(days=n) for n in range((end - start).days + 1)]


def safe_divide(numerator, denominator):
    return float(numerator) / float(denominator) if denominator else None


@dataclass(frozen=True)
class FilterContext:
    """Denormalized order lines as dictionaries, with one predicate per filtered column."""

    all_lines: list
    calendar: list
    conditions: dict

    def passing(self, rows):
        return [
            row
            for row in rows
            if all(
                predicate(row[name])
                for name, predicate in self.conditions.items()
                if name in row
            )
        ]

    def lifting(self, columns, **added):
        remaining_filters = {
            name: predicate
            for name, predicate in self.conditions.items()
            if name not in columns
        }
        return replace(self, conditions=remaining_filters | added)

    def on(self, days):
        return self.lifting(DATE.columns, calendar_date=set(days).__contains__)

    def sales_by(self, column):
        totals = Counter()
        for line in self.passing(self.all_lines):
            totals[line[column]] += line["line_total"]
        return totals

    def sales(self):
        daily_sales = self.sales_by("calendar_date")
        return sum(daily_sales.values()) if daily_sales else None

    def measures(self):
        """Compute the measures that require no specific grouping. The cell must be non-empty."""
        lines = self.passing(self.all_lines)
        sales = self.sales()
        customer_count = len(self.sales_by("customer_id"))
        thresholds = [
            (10000, "High Value"),
            (5000, "Medium Value"),
            (1000, "Low Value"),
        ]
        return self.period_measures() | {
            **dict.fromkeys(
                ["total_sales", "sales_by_category", "sales_by_region"], sales
            ),
            "total_quantity": sum(line["order_qty"] for line in lines),
            "average_order_value": safe_divide(
                sales, len(self.sales_by("sales_order_id"))
            ),
            "unique_customers": customer_count,
            "sales_per_customer": safe_divide(sales, customer_count),
            "customer_segment": next(
                (name for min_sales, name in thresholds if sales >= min_sales),
                "At Risk",
            ),
            "product_contribution": safe_divide(
                sales, self.lifting(PRODUCT.columns).sales()
            ),
            "regional_contribution": safe_divide(
                sales, self.lifting(["state_province_name"]).sales()
            ),
        }

    def period_measures(self):
        days = [row["calendar_date"] for row in self.passing(self.calendar)]
        start = days[0]
        end = days[-1]
        sales = self.sales()
        prev_month_end = start.replace(day=1) - timedelta(days=1)
        prev_month_sales = self.on(
            date_range(prev_month_end.replace(day=1), prev_month_end)
        ).sales()
        prev_year_sales = self.on(_same_period_last_year(days)).sales()
        yoy_growth = safe_divide(sales - (prev_year_sales or 0), prev_year_sales)
        trailing_sales = self.on(date_range(end - timedelta(days=29), end)).sales_by(
            "calendar_date"
        )
        return {
            "sales_mtd": self.on(date_range(end.replace(day=1), end)).sales(),
            "sales_ytd": self.on(date_range(date(end.year, 1, 1), end)).sales(),
            "sales_previous_month": prev_month_sales,
            "mom_growth": safe_divide(
                sales - (prev_month_sales or 0), prev_month_sales
            ),
            "sales_previous_year": prev_year_sales,
            "yoy_growth": yoy_growth,
            "growth_color": "Green" if (yoy_growth or 0) > 0 else "Red",
            "sales_moving_average": safe_divide(
                sum(trailing_sales.values()), len(trailing_sales)
            ),
        }

    def list_measures(self, product_name, customer_ids):
        """Compute the three measures that require grouping by product name and customer."""
        product_sales = self.lifting(["product_name"]).sales_by("product_name")
        product_rank = 1 + sum(
            sales > product_sales[product_name] for sales in product_sales.values()
        )
        customer_sales = self.lifting(CUSTOMER.columns).sales_by("customer_id")
        cell_sales = self.sales()
        cumulative_context = self.lifting(
            PRODUCT.columns, product_name=lambda name: name <= product_name
        )
        return {
            "top_products": product_rank if product_rank <= 10 else None,
            "running_total_product": cumulative_context.sales(),
            "customer_rank": 1
            + len(
                {
                    customer_sales[c]
                    for c in customer_ids
                    if customer_sales[c] > cell_sales
                }
            ),
        }


def _same_period_last_year(days):
    selected_days = set(days)
    for day in days:
        month_length = monthrange(day.year - 1, day.month)[1]
        yield date(day.year - 1, day.month, min(day.day, month_length))
        if (day + timedelta(days=1)).day == 1 and day - timedelta(
            days=1
        ) in selected_days:
            yield date(day.year - 1, day.month, month_length)
