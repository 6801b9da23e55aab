"""Protocol registry: the on-chain event topics each handler consumes.

A topic is 'package::module::Name' and matches any event type that starts
with it, so generic arguments after it are ignored.  Package ids are
public on-chain identifiers of the protocols' deployed packages.
"""

from __future__ import annotations

# Package ids of the deployed protocol packages, as published on chain.
CETUS_CLMM = "0x1eabed72c53feb3805120a081dc15963c204dc8d091542592abaf7a35689b2fb"
CETUS_LOCKING = "0x9e69acc50ca03bc943c4f7c5304c2a6002d507b51c11913b247159c60422c606"
CETUS_FARMS = "0x11ea791d82b5742cc8cab0bf7946035c97d9001d7c3803a93f119753da66f526"
TURBOS = "0x91bfbc386a41afcfd9b2533058d7e915a1d3829089cc268ff4333d54d6339ca1"
KRIYA = "0xa0eba10b173538c8fecca1dff298e488402cc9ff374f8a12ca7758eebe830b66"
KRIYA_FARM = "0x88701243d0445aa38c0a13f02a9af49a58092dfadb93af9754edb41c52f40085"
FLOWX_V2 = "0xba153169476e8c3114962261d1edc70de5ad9781b83cc617ecc8c1923191cae0"
FLOWX_V3 = "0x25929e7f29e0a30eb4e692952ba1b5b65a3a4d65ab5f2a32e1ba3edcb587f26d"
AFTERMATH_ROUTER = "0xdc15721baa82ba64822d585a7349a1508f76d94ae80e899b06e48369c257750e"
AFTERMATH_POOLS = "0xefe170ec0be4d762196bedecd7a065816576198a6527c99282a2551aaa7da38c"
AFTERMATH_STAKING = "0x4f0a1a923dd063757fd37e04a9c2cee8980008e94433c9075c390065f98e9e4b"
SUISWAP = "0x361dd589b98e8fcda9a7ee53b85efabef3569d00416640d2faa516e3801d7ffc"
BLUEMOVE = "0xb24b6789e088b876afabca733bed2299fbc9e2d6369be4d1acfa17d8145454d9"
NAVI = "0xd899cf7d2b5db716bd2cf55599fb0d5ee38a3061e7b6bb6eebf73fa5bc4c81ca"
SCALLOP_SPOOL = "0xe87f1b2d498106a2c61421cec75b7b5c5e348512b0dc263949a0e7a3c256571a"
SCALLOP_CORE = "0xefe8b36d5b2e43728cc323298626b83177803521d195cfb11e15b910e892fddf"
SCALLOP_BORROW = "0xc38f849e81cfe46d4e4320f508ea7dda42934a329d5a6571bb4c3cb6ea63f5da"
SCALLOP_SPOOL_REWARDS = "0xec1ac7f4d01c5bf178ff4e62e523e7df7721453d81d4904a42a0ffc2686c843d"
SCALLOP_INCENTIVE = "0xc63072e7f5f4983a2efaf5bdba1480d5e7d74d57948e1c7cc436f8e22cbeb410"
SCALLOP_VESCA = "0xcfe2d87aa5712b67cad2732edb6a2201bfdf592377e5c0968b7cb02099bd8e21"
SYSTEM = "0x3"

# Fixed coin types: the native coin, the CETUS token and its locked form,
# and the SCA token of the receipt-lending protocol.
NATIVE_COIN = "0x2::sui::SUI"
NATIVE_DECIMALS = 9
CETUS_COIN = "0x6864a6f921804860930db6ddbe2e16acdf8504495ea7481637a1c8b9a8fe54b::cetus::CETUS"
XCETUS_COIN = "0x9e69acc50ca03bc943c4f7c5304c2a6002d507b51c11913b247159c60422c606::xcetus::XCETUS"
SCA_COIN = "0x7016aae72cfc67f2fadf55769c0a7dd54291a583b63051a5ed71081cce836ac6::sca::SCA"

CHAIN = "SUI"

# Swap handlers, in the order trades are decoded, with their topics.
SWAP_TOPICS: dict[str, str] = {
    "cetus": f"{CETUS_CLMM}::pool::SwapEvent",
    "turbos": f"{TURBOS}::pool::SwapEvent",
    "kriya": f"{KRIYA}::spot_dex::SwapEvent",
    "flowx_v2": f"{FLOWX_V2}::pair::Swapped",
    "flowx_v3": f"{FLOWX_V3}::pool::Swap",
    "aftermath_router": f"{AFTERMATH_ROUTER}::swap_cap::SwapCompletedEvent",
    "aftermath_pool": f"{AFTERMATH_POOLS}::events::SwapEvent",
    "suiswap": f"{SUISWAP}::pool::SwapTokenEvent",
    "bluemove": f"{BLUEMOVE}::swap::Swap_Event",
}

# Exchange labels written to trades.
SWAP_EXCHANGES: dict[str, str] = {
    "cetus": "CETUS", "turbos": "TurbosFinance", "kriya": "Kriya", "flowx_v2": "FlowX",
    "flowx_v3": "FlowX", "aftermath_router": "AftermathFinance",
    "aftermath_pool": "AftermathFinance", "suiswap": "SuiSwap", "bluemove": "BlueMove",
}

# Sibling event types matched exactly inside one transaction.
NAVI_POOL_DEPOSIT = f"{NAVI}::pool::PoolDeposit"
NAVI_POOL_WITHDRAW = f"{NAVI}::pool::PoolWithdraw"
AFTERMATH_UNLOCKED = f"{AFTERMATH_STAKING}::events::UnlockedEvent"

# Object types that make an address the owner of a kiosk's items.
KIOSK_OWNER_CAPS = (
    "0x2::kiosk::KioskOwnerCap",
    "0x95a441d389b07437d00dd07e0b6f05f513d7659b13fd7c5d3923c7d9d847199b::ob_kiosk::OwnerToken",
)
