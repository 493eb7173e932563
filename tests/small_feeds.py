"""Factories for source table rows, with simple defaults. All data is synthetic."""

from datetime import date, datetime

SEP_10, SEP_11, SEP_12, SEP_13 = (date(2022, 9, day) for day in (10, 11, 12, 13))
NOON = datetime(2022, 9, 12, 12)
NOON_EPOCH = 1_662_984_000

LOAN_HEADER = "date,customerId,paymentPeriod,loanAmount,currencyType,evaluationChannel,interest_rate"
RISK_HEADER = "date,customerId,monthly_salary,health_score,current_debt,category"


def make_loan(
    day,
    customer_id,
    amount,
    term=12,
    currency="USD",
    rate=0.1,
    filed=None,
    channel="Web",
):
    return (
        day,
        customer_id,
        term,
        amount,
        currency,
        channel,
        rate,
        filed or day or SEP_12,
    )


def risk(day, customer_id, score=500, debt=None, segment="MASS", filed=None):
    return day, customer_id, 2000.0, score, debt, segment, filed or day or SEP_12


def make_customer_change(
    day, customer_id, first_name="Ann", phone="1", email=None, active=True, filed=None
):
    return (
        day,
        customer_id,
        first_name,
        "Roe",
        phone,
        email,
        "Female",
        None,
        active,
        filed or day or SEP_12,
    )


def make_upload(upload_id, object_key, *lines):
    return upload_id, object_key, NOON, "\n".join(lines)


def make_loan_file(upload_id, file_stem, *amounts):
    lines = (f"{SEP_12},A,12,{amount},USD,Web,0.1" for amount in amounts)
    return make_upload(upload_id, f"transactions/{file_stem}.csv", LOAN_HEADER, *lines)


def make_event(event_id, created_at, seconds_after_noon=0, latitude=None):
    return (
        event_id,
        None,
        "login",
        created_at,
        NOON_EPOCH + seconds_after_noon,
        None,
        latitude,
        None,
    )
