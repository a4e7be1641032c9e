"""Fixed label values of the user-acquisition export and the monthly plan sheets.

The upstream systems write these labels in Chinese; they are matched exactly as stored
(no trimming, no case folding), so a value such as ``"广告 "`` with a trailing space is
neither paid nor organic.
"""

# channel_type of paid (advertising) rows and of organic rows
PAID = "广告"
ORGANIC = "自然"

# channel_name of the organic rows of a plan sheet
ORGANIC_CHANNEL = "自然渠道"

# channel_name of the business-development ("partner") channel
PARTNER_CHANNEL = "商务"

# the core region
CORE_REGION = "中东T1"

# plan channel_name of the row holding the gross monthly revenue target
REVENUE_SENTINEL = "月流水"

# every valid export category
CATEGORIES = (
    "daily",
    "weekly",
    "month_amount",
    "now_month",
    "this_month",
    "last_month",
    "last_year_month",
    "price",
    "spending",
)

# categories whose ``dates`` holds one calendar day
DAY_CATEGORIES = ("daily", "this_month", "last_month", "last_year_month", "price", "spending")

# period labels of the same-period and month-comparison rows
PERIOD_LABELS = ("this_month", "last_month", "last_year_month")

# names of the five trailing weeks of a weekly edition, newest first:
# this week, one week ago, two weeks ago, three weeks ago, four weeks ago
WEEK_LABELS = ("本周", "前一周", "前两周", "前三周", "前四周")
