"""Business vocabulary: codes, text patterns and thresholds used by the filters.

All literals live here so a deployment on the original Chinese-language data
only swaps this module's values (see :data:`CHINESE`).
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace


@dataclass(frozen=True)
class Vocabulary:
    # Application statuses: 130 approved, 140 rejected, 160 disbursed.
    decided_statuses: tuple[int, ...] = (130, 140, 160)
    approved_statuses: tuple[int, ...] = (130, 160)
    rejected_status: int = 140
    # product_code of the internal test product, excluded everywhere.
    test_product_code: str = "1"
    # Product types in scope for most credit features (prefix match).
    scoped_type_prefixes: tuple[str, ...] = ("cardless", "revolving")
    # Industry level-1 values of the age-mix features.
    age_mix_industries: tuple[str, ...] = ("medical", "beauty")
    # Industry level-2 values of the recent-applicant counts, in output order.
    recent_industries: tuple[str, ...] = ("dental", "eye", "hearing")
    # Industry level-2 value of cosmetic surgery.
    cosmetic_industry: str = "cosmetic"
    # Treatment keywords matched at the start of the item text.
    item_keywords: tuple[str, ...] = ("filler", "laser")
    high_ticket_floor: int = 15000
    # Score column chosen by the store's level-2 industry.
    score_by_industry: tuple[tuple[str, str], ...] = (
        ("dental", "score_1"), ("hair", "score_3"), ("cosmetic", "score_5"),
        ("skin", "score_6"), ("acne", "score_7"), ("training", "score_8"))
    # Rejection reasons.
    policy_reject_type: str = "policy"
    score_reason_words: tuple[str, ...] = ("score", "XGB")
    score_reason_decoys: tuple[str, ...] = ("score routing",)
    score_reason_veto: str = "face"
    # Receipt upload states that mean failure.
    failed_upload_states: tuple[str, ...] = ("4", "5")
    # Complaint types that count (substring match, case-sensitive).
    complaint_words: tuple[str, ...] = ("fraud", "dispute", "student")
    junk_app_id: str = "\\"
    # Investigation findings and verdicts.
    fraud_findings: tuple[str, ...] = ("fraud", "cash-out")
    fraud_verdicts: tuple[str, ...] = ("fraud", "cash-out")
    excluded_verdicts: tuple[str, ...] = ("suspected",)
    # Collection flags: lost contact and suspected cash-out.
    lost_flag: int = 1
    cashout_flags: tuple[int, ...] = (12, 15)
    # Freeze scopes.
    store_scope: str = "store"
    order_scope: str = "order"
    # Vintage product substrings.
    vintage_products: tuple[tuple[str, str], ...] = (("cardless", "cardless"), ("selfpay", "selfpay"))
    # Success status of payments and refunds.
    success_status: str = "S"


DEFAULT = Vocabulary()

# The values of the original source system, for deployments on that data.
# Scoped product prefixes: 无卡 (card-less), 超G (revolving); vintage substrings
# 无卡 and 自付 (self-pay); age-mix industries 医疗 (medical), 美容 (beauty);
# recent industries 口腔 (dental), 眼科 (eye), 听力 (hearing); cosmetic 整形;
# score map 口腔 1, 植发 3, 整形 5, 皮肤科 6, 祛痘 7, 职培 8; policy rejection
# 策略拒绝; treatment keywords from fillers and face slimming to childlike-face
# needles; fraud findings and verdicts from merchant fraud to beauty loan scams;
# verdicts that don't count, such as suspected fraud; score words 分 and XGB, decoys 分流, 分期, 分类, veto 人脸; complaint
# types 商户欺诈, 商户纠纷, 学生贷.
FRAUD_WORDS = ("商户欺诈", "中介欺诈", "联合客户作案", "联合中介作案", "套现", "传销", "工作套路贷", "返现", "美容套路贷")
CHINESE = replace(
    DEFAULT,
    scoped_type_prefixes=("无卡", "超G"),
    age_mix_industries=("医疗", "美容"),
    recent_industries=("口腔", "眼科", "听力"),
    cosmetic_industry="整形",
    item_keywords=("玻尿酸", "除皱瘦脸", "皮肤美容", "面部美容", "抗衰", "抗初老", "激光脱毛", "热玛吉", "美白", "嫩肤",
                   "净肤", "美肤", "注射", "护理", "补水", "童颜针"),
    score_by_industry=(("口腔", "score_1"), ("植发", "score_3"), ("整形", "score_5"),
                       ("皮肤科", "score_6"), ("祛痘", "score_7"), ("职培", "score_8")),
    policy_reject_type="策略拒绝",
    score_reason_words=("分", "XGB"),
    score_reason_decoys=("分流", "分期", "分类"),
    score_reason_veto="人脸",
    fraud_findings=FRAUD_WORDS,
    fraud_verdicts=FRAUD_WORDS,
    excluded_verdicts=("代申请", "疑似欺诈", "虚假术后", "未能定性欺诈", "白马欺诈"),
    complaint_words=("商户欺诈", "商户纠纷", "学生贷"),
    vintage_products=(("cardless", "无卡"), ("selfpay", "自付")),
)
