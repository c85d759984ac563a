"""Labels from the HR and deal source systems, spelt exactly as those systems store them."""

# Job family and role of an estate agent.
AGENT_JOB_FAMILY = "Специалист отдела продаж"
AGENT_ROLE = "Риэлтор"

# Departments whose agents are on the sales roster.
SALES_ROSTER_DEPARTMENTS = (
    "Отдел новостроек",
    "Отдел продаж",
    "Департамент межрегиональных сделок",
    "Департамент новостроек",
    "Департамент продаж",
    "Отдел загородной недвижимости",
    "Отдел коммерческой недвижимости",
    "Отдел межрегиональных и международных сделок",
)

# Departments whose agents are on the strict roster.
STRICT_ROSTER_DEPARTMENTS = (
    "Департамент межрегиональных сделок",
    "Департамент новостроек",
    "Департамент коммерческой недвижимости",
    "Департамент продаж",
    "Отдел загородной недвижимости",
    "Отдел коммерческой недвижимости",
    "Отдел новостроек",
    "Отдел продаж",
)

# Work statuses that count as working: on annual leave, at work, not taking new requests.
ON_ANNUAL_LEAVE = "В ежегодном отпуске"
AT_WORK = "В работе"
REQUESTS_PAUSED = "Приостановить прием заявок"
WORKING_STATUSES = (ON_ANNUAL_LEAVE, AT_WORK, REQUESTS_PAUSED)

# Account status of a dismissed employee.
DISMISSED = "Уволен"

# Values of the flag that excludes an agent from results.
YES = "да"
NO = "нет"

# The two sides of a deal: purchase and sale.
DEAL_SIDES = ("покупка", "продажа")

# Maps each property class to its object_class values.
PROPERTY_CLASSES = {
    "country_house": ("Загородная",),
    "secondary_apartment": ("Вторичная", "Квартира"),
    "commercial": ("Коммерческая",),
    "new_building": ("Новостройка", "Новостройки"),
    "other_income": ("Прочие поступления",),
}

# Commission system 0: closed status, catch-all sub type and ticket, reportable tickets and revenue.
SYSTEM_0_CLOSED = "Закрыта (успех)"
SYSTEM_0_GENERAL_SUB_TYPE = "Общий"
SYSTEM_0_GENERAL_TICKET = "общее"
SYSTEM_0_TICKETS = (
    "Новостройки",
    "Покупка вторичная",
    "Покупка гаражи",
    "Покупка загородной",
    "Покупка коммерческой",
    "Продажа вторичная",
    "Продажа гаражи",
    "Продажа загородной",
)
SYSTEM_0_REVENUE_PREFIX = "комиссия"
SYSTEM_0_REVENUES = (
    "Комиссия (покупатель / наниматель)",
    "Комиссия (продавец / наймодатель)",
    "Комиссия (услуга)",
)

# Commission system 1: closed status and reportable revenue.
SYSTEM_1_CLOSED = "Закрыта"
SYSTEM_1_REVENUE = "Сделка"
